"""End-to-end tests for the CSV jobs and other CLI commands. All people and order data is synthetic."""

import shlex
import shutil

import pytest
from pyspark.ml import PipelineModel

from tablemill.cli import main
from tablemill.ml.tracking import RunLog
from tablemill.sources.csv import read_csv
from tests import brute_force
from tests.awkward_tables import read_rows
from tests.support import to_multiset


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns its stdout, with spaces removed to ignore table padding."""

    def run_command(command: str) -> str:
        main(shlex.split(command), spark)
        return capsys.readouterr().out.replace(" ", "")

    return run_command


@pytest.fixture
def people(tmp_path):
    path = tmp_path / "people.csv"
    path.write_text(
        'id,full name,city,age\n1,Ann,,20\n1,Ann,,20\n2,,"",30\n3,Bo,NA,\n4,Cy,none,41\n'
    )
    return path


def test_aggregate_cleans_input_and_overwrites_output(spark, run, people, tmp_path):
    for _ in range(2):
        run(
            f"aggregate {people} {tmp_path}/out --fill city=none --group city --value age"
        )
    output_df = read_csv(spark, f"{tmp_path}/out")
    assert output_df.columns == ["city", "avg_age", "sum_age"]
    assert to_multiset(output_df) == to_multiset(
        [("none", 30.5, 61), ("", 30.0, 30), ("NA", None, None)]
    )


def test_transform_applies_steps_in_argument_order(spark, run, people, tmp_path):
    run(
        f"transform {people} {tmp_path}/out --fill age=0 --rename 'full name=name' --select age,name --rename x=y"
    )
    assert to_multiset(read_csv(spark, f"{tmp_path}/out")) == to_multiset(
        [(20, "Ann"), (30, None), (0, "Bo"), (41, "Cy")]
    )


def test_describe_counts_empty_strings_and_na_as_non_null(run, people):
    output = run(f"describe {people}")
    assert "|city|2|text|5|4|3|" in output and "|age|3|integer|5|4|4|" in output


def test_describe_supports_default_and_custom_missing_value_tokens(run, people):
    assert "|city|2|text|5|4|1|" in run(f"describe {people} --no-line-breaks --missing")
    assert "|city|2|text|5|4|2|" in run(f"describe {people} --missing none")


def test_load_by_position_reports_quarantined_records(spark, run, people, tmp_path):
    (tmp_path / "other.csv").write_text('a,b,c,d\r5,"Di\r\n",x,7\r6,Ed\r')
    assert "|other.csv|6,Ed|" in run(
        f"load {tmp_path}/*.csv {tmp_path}/out --names id name city age"
    )
    loaded_df = spark.read.parquet(f"{tmp_path}/out/broken=false")
    assert loaded_df.count() == 6 and to_multiset(
        loaded_df.filter("id = 5").select("name", "age")
    ) == to_multiset([("Di\r\n", 7)])


def test_close_generates_statements_through_cutoff_date(run, awkward_folder, tmp_path):
    table_paths = f"{awkward_folder}/bank_accounts.parquet {awkward_folder}/bank_transactions.parquet"
    output = run(f"close {table_paths} {tmp_path}/book --through 2024-04-01")
    assert (
        "|2024-02-01|" in output
        and "|2024-04-01|" in output
        and "|2024-07-01|" not in output
    )


def test_run_executes_report_by_name(spark, run, awkward_folder, tmp_path):
    assert "|position|" in run(
        f"run orders.top_orders_preview {awkward_folder} --output {tmp_path}/top"
    )
    assert spark.read.parquet(f"{tmp_path}/top").count() == 20
    with pytest.raises(SystemExit):
        run(f"run orders.no_such_job {awkward_folder}")


def test_ingest_lines_and_totals_commands(run, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/a.csv").write_text(
        "order_id,customer_id,product,quantity,price\n1,2,Rug,3,4\nbroken\n"
    )
    output = run(f"ingest {tmp_path}/inbox {tmp_path}/orders {tmp_path}/quarantine")
    assert "|loaded|1|" in output and "|rejected|1|" in output
    assert "|a.csv|2|0|broken|" in run(f"lines {tmp_path}/inbox --start 2")
    assert "|Rug|1|3|3.0|" in run(f"totals {tmp_path}/inbox {tmp_path}/totals")


def run_stream_command(run, folder, tmp_path, command, initial_table, events_table):
    """Run a streaming command on one file of events and return its stdout and the rows of both input tables."""
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{folder}/{events_table}.parquet", tmp_path / "inbox")
    output = run(
        f"{command} {folder}/{initial_table}.parquet {tmp_path}/inbox {tmp_path}/table --rows 500"
    )
    return output, read_rows(folder, initial_table), read_rows(folder, events_table)


def test_balances_stream_matches_reference(run, awkward_folder, tmp_path):
    output, *tables = run_stream_command(
        run, awkward_folder, tmp_path, "balances", "bank_accounts", "bank_transactions"
    )
    expected_balances = {
        account: balance
        for _, account, _, balance in brute_force.replay_transactions(
            *tables, "received_at"
        )
    }
    assert all(
        f"\n|{account}|{balance}|" in output
        for account, balance in expected_balances.items()
    )


def test_users_stream_matches_reference(run, awkward_folder, tmp_path):
    output, *tables = run_stream_command(
        run, awkward_folder, tmp_path, "users", "library_users", "user_requests"
    )
    assert all(
        f"|{origin}|{row_id}|" in output
        for origin, row_id, *_ in brute_force.apply_requests(*tables)[0]
    )


def test_score_uses_model_saved_by_experiment(spark, run, tmp_path):
    samples_path = tmp_path / "samples.csv"
    samples_path.write_text(
        "size,target\n" + "".join(f"{n},small\n{n + 100},big\n" for n in range(20))
    )
    options = "--algorithm RandomForest --features size --positive big --option trees=5"
    assert "|accuracy|1.0|" in run(
        f"experiment {samples_path} {tmp_path}/log {options}"
    )
    model_path = (
        RunLog(spark, f"{tmp_path}/log")
        .metrics()
        .first()
        .artifacts["RandomForest_model"]
    )
    run(f"score {model_path} {samples_path} {tmp_path}/scored")
    scored_df = read_csv(spark, f"{tmp_path}/scored")
    expected_df = PipelineModel.load(model_path).transform(
        read_csv(spark, str(samples_path))
    )
    assert to_multiset(scored_df) == to_multiset(
        (row.size, row.target, row.probability[1], row.prediction)
        for row in expected_df.collect()
    )
