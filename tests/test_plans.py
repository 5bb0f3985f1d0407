"""Physical plans: the report scans once, joins nothing and runs no Python."""

from dwellkit.plans.reports import flyer_report
from dwellkit.sources import read_table
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_has_one_scan_no_join_no_python(spark):
    plan = _plan(flyer_report(read_table(spark, data_dir("sf0.01"), "flyer_events")))
    assert plan.count("FileScan parquet") == 1
    assert "Join" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_report_reads_only_needed_columns(spark):
    plan = _plan(flyer_report(read_table(spark, data_dir("sf0.01"), "flyer_events")))
    schema = plan[plan.index("ReadSchema:"):].split("\n")[0]
    for unused in ("merchant_id", "payload_id", "ingested_at"):
        assert unused not in schema


def test_pairing_never_partitions_by_whole_group(spark):
    import re

    from dwellkit.plans.reports import flyer_pairs_of

    df = flyer_pairs_of(read_table(spark, data_dir("sf0.01"), "flyer_events"))
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    windows = re.findall(r"\], \[([^\]]*)\], \[([^\]]*)\]$", plan, re.MULTILINE)
    assert windows
    for partition, order in windows:
        if "key#" in order:
            assert "_bucket" in partition, (partition, order)
        else:
            assert order.startswith("_bucket"), (partition, order)
