"""End-to-end CLI tests, from publishing events to querying the tables. The routing key is a dummy value."""

import shlex
from unittest.mock import MagicMock

import pytest

from lullwatch import cli
from lullwatch.analysis.incidents import get_state_periods
from lullwatch.jobs import backfill
from lullwatch.session import shared_folder
from lullwatch.sources.tables import Warehouse
from lullwatch.sources.topics import FolderTopic
from lullwatch.streaming.incidents import history_table
from tests.builders import MARCH_3_MS, records, write_datasets
from tests.compare import collect_sorted


@pytest.fixture
def run(spark, tmp_path):
    """Publish six error events and return a CLI runner that expands ``@`` to the test's temp directory."""

    def run_command(command: str) -> None:
        cli.execute(spark, cli.parse(shlex.split(command.replace("@", str(tmp_path)))))

    outbox = [
        ("a", "error", "down", (MARCH_3_MS + n) * 1000) for n in (0, 0, 1, 2, 3, 4)
    ]
    write_datasets(
        tmp_path, {"event_outbox": outbox, "senders": [("a", "api", 30, 45)]}
    )
    run_command("publish @/event_outbox.parquet --target @/in")
    run_command("close @/in")
    return run_command


def test_monitor_and_table_maintenance_commands(
    spark, run, tmp_path, monkeypatch, capsys
):
    tables = Warehouse(spark, tmp_path / "w")
    monkeypatch.delenv(cli.ROUTING_KEY_ENV_VAR, raising=False)
    run(
        "monitor --source @/in --target @/out --warehouse @/w --url dry-run --key sender --checkpoint @/c --once"
    )
    monkeypatch.setenv(cli.ROUTING_KEY_ENV_VAR, "made-up-key")
    run("redeliver --source @/out --warehouse @/w --url dry-run")
    assert collect_sorted(tables.outcomes.read().select("attempt", "outcome")) == [
        (1, "not_configured"),
        (2, "sent"),
    ]

    run("lag --events @/in --alerts @/out --warehouse @/w --output @/lag")
    lag = spark.read.parquet(str(tmp_path / "lag"))
    assert collect_sorted(
        lag.selectExpr("count(DISTINCT consumer_group)", "sum(pending)")
    ) == [(4, 0)]

    run("merge events --source @/in --warehouse @/w")
    run("compact events --warehouse @/w")
    run(
        "rollup 2025-03-03 --warehouse @/w --senders @/senders.parquet --table @/rollup"
    )
    run(
        "sql 'SELECT alert, (SELECT count(*) FROM events) AS n FROM alerts' --warehouse @/w"
    )
    assert "|missing_event, count: 6|6 " in capsys.readouterr().out

    run("expire events --warehouse @/w")
    assert tables.events.read().isEmpty()
    expire_output = capsys.readouterr()
    assert (
        "version=0/day=2025-03-03" in expire_output.out and "bytes" in expire_output.err
    )
    run("superseded events --warehouse @/w")
    assert capsys.readouterr().out == expire_output.out


@pytest.mark.parametrize(
    ("command", "published"),
    [
        ("detect --clock send --key sender --senders @/senders.parquet", 1),
        ("copy --prefix ALERT:", 6),
        ("dedup", 5),
        ("throttle", 1),
        (
            "suppress --windows @/maintenance_windows.parquet --senders @/senders.parquet --table @/held",
            6,
        ),
        ("gate --late @/late", 6),
        ("transitions", 1),
        ("bursts", 6),
        ("error-rates --senders @/senders.parquet", 5),
        ("delays", 1),
    ],
)
def test_topic_to_topic_jobs_publish_expected_counts(
    spark, run, tmp_path, command, published
):
    run(f"{command} --source @/in --target @/out --checkpoint @/c --once")
    assert FolderTopic(spark, tmp_path / "out").read().count() == published


@pytest.mark.parametrize(
    "command",
    [
        "load events --source @/in --warehouse @/t --checkpoint @/c --once",
        "forward --source @/in --warehouse @/t --url dry-run --checkpoint @/c --once",
        "status --source @/in --table @/t --checkpoint @/c --once",
        "query sender_coverage @ --output @/t",
    ],
)
def test_table_commands_write_parquet_files(run, tmp_path, command):
    run(command)
    assert list((tmp_path / "t").rglob("*.parquet"))


@pytest.mark.parametrize(("routing_key", "flagged"), [("", 6), ("made-up-key", 0)])
def test_undelivered_command_reads_outcomes_table(
    spark, run, tmp_path, monkeypatch, routing_key, flagged
):
    monkeypatch.setenv(cli.ROUTING_KEY_ENV_VAR, routing_key)
    run(
        "forward --source @/in --warehouse @/w --url dry-run --checkpoint @/forwarded --once"
    )
    future_outcome = spark.range(1).selectExpr(
        "id AS record_id", "current_timestamp() + INTERVAL 1 HOUR AS called_at"
    )
    Warehouse(spark, tmp_path / "w").outcomes.append(future_outcome)
    run(
        "undelivered --source @/in --target @/out --warehouse @/w --checkpoint @/watched --once"
    )
    assert FolderTopic(spark, tmp_path / "out").read().count() == flagged


def test_incidents_command_reads_outcomes_table(spark, run, tmp_path, monkeypatch):
    monkeypatch.setenv(cli.ROUTING_KEY_ENV_VAR, "made-up-key")
    (tmp_path / "actions").mkdir()
    run(
        "forward --source @/in --warehouse @/w --url dry-run --checkpoint @/forwarded --once"
    )
    run("incidents @/actions --warehouse @/w --table @/t --checkpoint @/tracked --once")
    assert (
        collect_sorted(
            get_state_periods(history_table(spark, tmp_path / "t").read()).select(
                "state"
            )
        )
        == [("open",)] * 6
    )


def test_backfill_accepts_date_range_or_single_date(spark, run, source, tmp_path):
    source.publish(records(spark, [(MARCH_3_MS - 1, "a", None)]))
    for days in ("2025-03-02 2025-03-03", "2025-03-03"):
        run(
            f"backfill {days} --source @/source --table @/t --key sender --senders @/senders.parquet"
        )
        alerts = backfill.read_daily_alerts(
            backfill.silences_table(spark, tmp_path / "t")
        )
        assert collect_sorted(alerts.select("key", "timestamp")) == [
            ("a", MARCH_3_MS + 44)
        ]


def test_wall_clock_requires_explicit_threshold(run):
    with pytest.raises(SystemExit, match="threshold"):
        run("detect --clock wall --source @/in --target @/out --checkpoint @/c")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = MagicMock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
