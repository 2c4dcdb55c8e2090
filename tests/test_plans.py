"""Plan checks: the record-to-person path runs no Python, parses each record
once, and resolves persons with a single shuffle of the cleaned rows."""

from cadastro.plans import jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_person_path_runs_no_python(spark, small):
    plan = plan_text(jobs.resolve_persons(spark, small))
    for node in ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"]:
        assert node not in plan


def test_each_record_is_tokenized_once(spark, small):
    rejected = jobs.CandidateLoad(spark, small).rejected()
    for df in [jobs.valid_records(spark, small), jobs.resolve_persons(spark, small), rejected]:
        plan = plan_text(df)
        assert plan.count("regexp_extract_all") == 1, plan


def test_validity_filter_reads_bound_columns(spark, small):
    plan = plan_text(jobs.valid_records(spark, small))
    filters = [line for line in plan.splitlines() if "Filter" in line and "isnotnull(cpf" in line]
    assert filters
    assert all("regexp" not in line for line in filters)


def test_catalog_is_broadcast_into_the_scan(spark, small):
    plan = plan_text(jobs.stage_records(spark, small))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
