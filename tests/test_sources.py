"""Tests for readers and writers. All file contents, including the corrupt ones, are synthetic."""

import json
import os
from types import SimpleNamespace

import pytest

from tallyhouse import session
from tallyhouse.errors import (
    CorruptInputError,
    ConfigurationError,
    MissingInputError,
    RowCountError,
)
from tallyhouse.sources import schemas
from tallyhouse.sources.call_files import parse_call_lines, read_call_lines
from tallyhouse.sources.delimited import read_csv, write_csv
from tallyhouse.sources.filing_pages import read_pages, parse_pages
from tallyhouse.sources.releases import ReleaseStore
from tallyhouse.sources.tables import read_table_with_inferred_schema
from tallyhouse.sources.warehouse import Warehouse
from tests.support import INF, NAN, frame, rows


@pytest.mark.parametrize(
    "extra",
    [[], ["two\nlines", 'quote "\n" and break']],
    ids=["one line", "line breaks"],
)
def test_csv_round_trip_preserves_text_and_numbers(spark, tmp_path, extra):
    texts = [
        "a,b",
        'say "hi"',
        '"',
        "back\\slash",
        "end\\",
        '\\"',
        " padded ",
        "\ttab",
        " ",
        "端末",
        "#x",
        "null",
    ]
    texts += extra
    records = [(2**53 + i, text, 0.1 + i) for i, text in enumerate(texts)] + [
        (None, "x" * 50_000, INF)
    ]
    source_df = frame(
        spark, "id bigint, text string, amount double", [*records, (0, "", NAN)]
    )
    path = write_csv(source_df, str(tmp_path), "data")
    loaded_df = read_csv(spark, path, {"id": "bigint", "amount": "double"})
    assert rows(loaded_df) == [records[-1], (0, None, None), *records[:-1]]


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "calls.csv").write_text(
        '"emp.var.rate";Agent;"default";AGE\n1.5;x;no;41.0\nn/a;y;;junk\n'
    )
    calls_df = read_csv(spark, str(tmp_path), schemas.CAMPAIGNS, sep=";")
    assert (
        calls_df.schema.simpleString()
        == "struct<emp_var_rate:double,agent:string,in_default:string,age:bigint>"
    )
    assert rows(calls_df) == [(None, "y", None, None), (1.5, "x", "no", 41)]


def test_only_undeclared_columns_are_inferred(spark, tmp_path):
    (tmp_path / "payments.csv").write_text("addr1,V9,M4,V10\n315,1.5,M0,\n")
    payments_df = read_csv(
        spark, str(tmp_path), schemas.CARD_TRANSACTIONS, infer_others=True
    )
    assert (
        payments_df.schema.simpleString()
        == "struct<addr1:double,v9:double,m4:string,v10:double>"
    )
    assert rows(payments_df) == [(315.0, 1.5, "M0", None)]


def test_csv_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), {}).collect()


@pytest.mark.parametrize(
    "broken",
    ['1,"Unclosed,2', '1,Cut,"off', "1,Short", "1,Long,2,3", '1,"Half"quoted,2'],
)
def test_malformed_csv_record_raises_error_with_file_name(spark, tmp_path, broken):
    (tmp_path / "banks.csv").write_text(
        "\n".join(["a,b,c", "1,Sound,2", broken, "1,Sound,2"])
    )
    with pytest.raises(
        Exception, match="Not a record of 3 complete fields in .*banks.csv"
    ):
        read_csv(spark, str(tmp_path), {}).collect()
    with pytest.raises(
        CorruptInputError if broken.count('"') % 2 else Exception, match="banks.csv"
    ):
        read_csv(spark, str(tmp_path), {}, multiline=True).collect()


def test_csv_with_embedded_quote_keeps_all_rows_and_stays_splittable(spark, tmp_path):
    (tmp_path / "banks.csv").write_text(
        "\ufeffcert,name\r\n" + '1,The 5" Bank\r\n' + "2,Plain\r\n" * 999
    )
    with session.temporary_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "700"}
    ):
        banks_df = read_csv(spark, str(tmp_path), {"cert": "bigint"})
        assert banks_df.rdd.getNumPartitions() > 10
        assert rows(banks_df) == [(1, 'The 5" Bank'), *[(2, "Plain")] * 999]


def test_missing_or_empty_csv_input_raises_error(spark, tmp_path):
    with pytest.raises(MissingInputError, match="not found"):
        read_csv(spark, str(tmp_path / "absent"), {})
    with pytest.raises(MissingInputError, match="no header"):
        read_csv(spark, str(tmp_path), {})


def test_each_call_file_is_parsed_with_its_own_header(spark):
    files = {
        1: [
            '"age";"job";"y";"nr.employed"',
            '30;"a; ""b""";"yes";5.5',
            "",
            '"n/a";" x ";"";',
            '31;"cut',
        ],
        2: ["y;agent;default;age", "no;desk;yes;50;surplus"],
    }
    lines = [
        (file_id, i, line)
        for file_id, file_lines in files.items()
        for i, line in enumerate(file_lines, 1)
    ]
    calls_df = parse_call_lines(
        frame(
            spark,
            schemas.to_ddl(schemas.CAMPAIGN_LINES),
            [*lines, (3, 2, "40;no header")],
        )
    )
    assert rows(
        calls_df, "file_id", "age", "job", "in_default", "nr_employed", "y"
    ) == [
        (1, None, " x ", None, None, None),
        (1, 30, 'a; "b"', None, 5.5, "yes"),
        (1, 31, "cut", None, None, None),
        (2, 50, None, "yes", None, "no"),
        (3, None, None, None, None, None),
    ]


def test_very_wide_line_or_header_does_not_affect_other_files(spark):
    padding = ";" * 25_000
    lines = [
        (1, 1, "age;y"),
        (1, 2, f"30;yes{padding}"),
        (2, 1, f";y{padding}age"),
        (2, 2, f";no{padding}40"),
    ]
    calls_df = parse_call_lines(
        frame(spark, schemas.to_ddl(schemas.CAMPAIGN_LINES), lines)
    )
    assert rows(calls_df, "file_id", "age", "y") == [(1, 30, "yes"), (2, 40, "no")]


def test_parse_pages_accepts_integers_in_decimal_or_scientific_notation(spark):
    record = '{"REPDTE": 20260331.0, "ASSET": 12345678.0, "DEP": "1e3", "NETINC": 12345678.5, "NONII": 1e19}'
    pages_df = frame(
        spark, "page_id int, body string", [(0, f'{{"data": [{{"data": {record}}}]}}')]
    )
    parsed_rows = rows(
        parse_pages(pages_df), "repdte", "asset", "dep", "netinc", "nonii"
    )
    assert parsed_rows == [(20260331, 12345678, 1000, None, None)]


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    lines = [f"line {line_no}" for line_no in range(1, 501)]
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("\r\n".join(lines))
    with session.temporary_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "700"}
    ):
        numbered_lines = rows(read_call_lines(spark, str(tmp_path)))
    assert [row[1:] for row in numbered_lines] == list(enumerate(lines, 1)) * 2


def test_parse_pages_isolates_malformed_fields_and_entries_and_reports_invalid_pages(
    spark,
):
    entries = [
        {
            "data": {
                "CERT": " 7 ",
                "INSTNAME": 'É "x"',
                "ASSET": [1],
                "DEP": 1.5,
                "LNLSNET": "NaN",
                "NPERFV": 2,
            }
        },
        5,
        {"data": {"CERT": 8, "ASSET": 2**53 + 1, "TIER1RBC": "NaN", "dep": 3}},
    ]
    bodies = [
        json.dumps({"data": entries}, indent=1),
        json.dumps({"data": entries})[:-1],
        '{"errors": []}',
        None,
    ]
    pages_df = frame(
        spark,
        "page_id int, body string",
        enumerate([*bodies, '{"data": []}', '{"data": 3}']),
    )
    parsed_df = parse_pages(pages_df)
    assert rows(
        parsed_df.filter("cert IS NOT NULL"),
        "cert",
        "instname",
        "asset",
        "dep",
        "lnlsnet",
        "nperfv",
    ) == [
        (7, 'É "x"', None, None, None, 2.0),
        (8, None, 2**53 + 1, None, None, None),
    ]
    assert rows(parsed_df.filter("problem IS NOT NULL"), "page_id", "problem") == [
        (1, "not a complete JSON object"),
        (2, "no list of records"),
        (3, "no body"),
        (5, "no list of records"),
    ]


def test_pages_can_be_read_from_files(spark, tmp_path):
    (tmp_path / "page.json").write_text(
        json.dumps({"data": [{"data": {"CERT": 7}}]}, indent=2)
    )
    assert rows(parse_pages(read_pages(spark, str(tmp_path))), "cert") == [(7,)]


def test_table_is_fully_overwritten_and_readable_by_later_session(spark, warehouse):
    warehouse.replace("raw.things", frame(spark, "old int", [(1,), (2,)]))
    warehouse.replace_checked("raw.things", frame(spark, "new string", [("x",)]))
    assert rows(spark.sql(f"SELECT new FROM {warehouse.prefix}_raw.things")) == [("x",)]

    empty_catalog_warehouse = Warehouse(
        spark, warehouse.root, f"{warehouse.prefix}_later"
    )
    assert rows(empty_catalog_warehouse.read("raw.things")) == [("x",)]
    with pytest.raises(MissingInputError):
        warehouse.read("raw.absent")


def test_relative_root_with_space_resolves_consistently_for_files_and_catalog(
    spark, tmp_path
):
    relative_warehouse = Warehouse(
        spark, os.path.relpath(tmp_path / "my warehouse"), "nearby"
    )
    relative_warehouse.replace("raw.ids", spark.range(2))
    assert (
        read_table_with_inferred_schema(
            spark, str(tmp_path / "my warehouse" / "raw"), "ids"
        ).count()
        == 2
    )
    assert relative_warehouse.replace("raw.ids", spark.range(3)).count() == 3


def test_row_count_mismatch_fails_write(spark, warehouse):
    assert (
        warehouse.replace_checked("raw.things", frame(spark, "id int", [])).count() == 0
    )
    with pytest.raises(RowCountError):
        warehouse.replace_checked("raw.things", spark.range(3), expected_rows=2)
    assert warehouse.read("raw.things").count() == 0


def test_failed_write_preserves_existing_table_and_exposes_no_partial_rows(
    spark, warehouse
):
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "if(id < 99, id, raise_error('disk full')) AS id"
    )
    for expected_rows in ([], [(-1,)]):
        with pytest.raises(Exception, match="disk full"):
            warehouse.replace("raw.ids", failing_df)
        assert (
            rows(warehouse.read("raw.ids")) if warehouse.exists("raw.ids") else []
        ) == expected_rows
        assert rows(warehouse.replace("raw.ids", spark.range(-1, 0))) == [(-1,)]


def test_retention_keeps_latest_releases_and_releases_from_other_runs(spark, tmp_path):
    ReleaseStore(spark, str(tmp_path)).publish_table("ids", spark.range(1))
    store = ReleaseStore(spark, str(tmp_path), keep=2)
    for row_count in range(2, 6):
        store.publish_table("ids", spark.range(row_count))
    assert store.superseded() == [f"{tmp_path}/000001", f"{tmp_path}/000004"]
    assert store.read("ids").count() == 5


def test_path_traversal_in_table_name_is_rejected(warehouse):
    with pytest.raises(ValueError, match="Not a table name"):
        warehouse.path("raw./../elsewhere")


def test_readers_never_see_an_unpublished_release(spark, warehouse):
    store = warehouse.releases("published")
    with pytest.raises(MissingInputError):
        store.read("ids")
    store.publish_table("ids", spark.range(1))
    spark.range(2).write.parquet(f"{store.draft()}/ids")
    assert store.read("ids").count() == 1
    store.publish_table("ids", spark.range(3))
    assert store.read("ids").count() == 3


def test_scratch_data_uses_configured_shared_dir(spark, warehouse):
    assert warehouse.root.startswith("file:" + spark.conf.get("spark.checkpoint.dir"))


def test_cluster_without_shared_dir_raises_configuration_error():
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    cluster_session = SimpleNamespace(conf={}, sparkContext=spark_context)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        session.get_shared_dir(cluster_session)
