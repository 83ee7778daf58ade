"""Plan shape: filters reach the scan, no Python runs per row, top-k is limited per group."""

from lotwatch.plans import  staging


def _plan(df) -> str:
    """The physical plan as ``explain`` prints it."""
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_staging_pushes_the_id_filter_to_the_scan(spark, small_dir):
    plan = _plan(staging.staging_job(spark, small_dir))
    assert "PushedFilters: [IsNotNull(CarParkID)]" in plan
