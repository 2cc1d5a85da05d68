from datetime import timedelta

import pytest

from logweir import cli
from logweir.sources import schemas
from logweir.tables.spec import TableSpec
from logweir.tables.table import Table
from tests.support import assert_rows_equal, at, write_parquet_file, make_df


@pytest.mark.parametrize("command", cli.COMMANDS, ids=lambda command: command.__name__)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__.split()[0] in capsys.readouterr().out


def test_load_tier_and_expire_table(spark, tmp_path, capsys):
    now = at("2024-06-03 18:00")
    hits = [(days, 1, 1, None, None, now - timedelta(days=days)) for days in (0, 5, 40)]
    source_path = write_parquet_file(tmp_path / "source", schemas.PAGE_HITS, hits)
    table_path = f"{tmp_path}/hits"
    maintenance_args = (
        f"--table {table_path} --column inserted_at --as-of 2024-06-03T18:00"
    )
    for command_line in [
        f"buffer-hits --source {source_path} --target {table_path} --progress {tmp_path}/progress",
        f"move-aged-rows {maintenance_args} --tiers hot cold,2d,{tmp_path}/cold",
        f"expire {maintenance_args} --retention 30d --grace 1h",
        f"list-unused-folders --table {table_path}",
    ]:
        cli.main(command_line.split())

    table = Table.open(spark, table_path)
    cold_folders = [folder for folder in table.folders if folder.volume]
    assert_rows_equal(table.read().select("insert_seq"), [(0,), (5,)])
    assert_rows_equal(table.read(folders=cold_folders).select("insert_seq"), [(5,)])
    assert len(capsys.readouterr().out.split()) == 2


def test_report_is_printed_or_written_to_parquet(spark, sample_dir, tmp_path, capsys):
    report_args = [
        "heaviest-rows",
        "--log",
        f"{sample_dir}/query_log.parquet",
        "--count",
        "3",
    ]
    cli.main(["--output", f"{tmp_path}/report", *report_args])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/report").select("place"), [(1,), (2,), (3,)]
    )
    cli.main(["run-query", "--name", "errors_hourly", "--data-dir", sample_dir])
    assert "error_count" in capsys.readouterr().out


@pytest.mark.parametrize(
    "search",
    [
        "find-values --column code --values 7 8 --index",
        "find-token --column text --token needle --index",
        "find-in-copy --column code --value 7 --copy",
    ],
)
def test_lookups_build_index_or_sorted_copy_and_return_matches(spark, tmp_path, search):
    schema_ddl = "code int, text string"
    table = Table.create(spark, f"{tmp_path}/table", TableSpec(schema_ddl))
    table.append(make_df(spark, schema_ddl, [(7, "a needle"), (1, "needles")]))
    cli.main(
        f"--output {tmp_path}/found {search} {tmp_path}/aid --table {table.location}".split()
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/found"), [(7, "a needle")])
