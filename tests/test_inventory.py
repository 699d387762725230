"""Row-level tests of the field inventory on small DataFrames. All names and values are synthetic."""

import datetime
from collections import Counter
from decimal import Decimal

import pytest

from lakecensus import (
    Dataset,
    Keywords,
    Labels,
    Mode,
    RowOrder,
    inventory,
    inventory_dataset,
)
from lakecensus.jobs.dataset_scan import InvalidBudgetError
from lakecensus.operators import sampling
from lakecensus.operators.inventory import INVENTORY_COLUMNS, mask_samples
from lakecensus.operators.structure import leaf_summary
from lakecensus.sources.datasets import UnknownFileType, read_dataset, write_dataset
from tests.support import assert_same_rows, physical_plan

PERSON_TYPE = "struct<firstName:string, age:int>"
NAMES_TYPE = "struct<firstName:string, lastName:string>"
ROUTES_SCHEMA = "destArray array<string>, origArray array<string>"
NESTED_ARRAYS_SCHEMA = (
    f"contactArray array<map<string,string>>, paxArray array<{NAMES_TYPE}>"
)


def container_row(name, parent=""):
    return name, parent, "", "-"


def collect_inventory(spark, schema, rows, **options):
    result = inventory(spark.createDataFrame(rows, schema), **options)
    return [
        (r.name, r.parent, r.SAMPLE_DATA, r.PERSONAL_DATA) for r in result.collect()
    ]


FIRST_VALUE_CASES = {
    "strings": (
        "firstName string, secondName string",
        [("Cy", "Lee"), ("Bo", "Kim"), ("Ana", None), (None, None)],
        [(".firstName", "", "Cy", "Y"), (".secondName", "", "Lee", "Y")],
    ),
    "ints": (
        "dob int, monthNum int",
        [(1980, 3), (1991, 11), (2002, None)],
        [(".dob", "", "1980", "Y"), (".monthNum", "", "3", "N")],
    ),
    "bigints": (
        "milesAcc bigint, pointsAcc bigint",
        [(10, 5000000000), (20, 6), (30, None)],
        [(".milesAcc", "", "10", "N"), (".pointsAcc", "", "5000000000", "N")],
    ),
    "other types are left out": (
        "dob double, monthNum int, seats array<int>, offers array<array<string>>",
        [(1980.0, 3, [1], [["a"]])],
        [
            (".monthNum", "", "3", "N"),
            container_row(".seats"),
            container_row(".offers"),
        ],
    ),
    "each column has its own anchor": (
        "a string, b string",
        [(None, ""), (None, "y"), ("x", "z")],
        [(".a", "", "x", "N"), (".b", "", "", "N")],
    ),
    "string arrays": (
        ROUTES_SCHEMA,
        [(["a", "b"], ["c", "d"]), (["e", "f"], None), (None, None)],
        [
            container_row(".destArray"),
            (".destArray", "destArray", "a", "N"),
            container_row(".origArray"),
            (".origArray", "origArray", "c", "N"),
        ],
    ),
    "null arrays": (
        ROUTES_SCHEMA,
        [(None, None)],
        [container_row(".destArray"), container_row(".origArray")],
    ),
    "arrays that are empty or start with null": (
        ROUTES_SCHEMA,
        [([], [None, "x"]), (["a"], ["b"])],
        [container_row(".destArray"), container_row(".origArray")],
    ),
    "maps": (
        "contactPhone map<string,string>, contactEmail map<string,string>",
        [({"mobile": "2"}, {"office": "o"}), ({"home": "3"}, None)],
        [
            container_row(".contactPhone"),
            (".contactPhone.mobile", "contactPhone", "2", "N"),
            container_row(".contactEmail"),
            (".contactEmail.office", "contactEmail", "o", "Y"),
        ],
    ),
    "null maps, null values and numbers": (
        "a map<string,string>, b map<string,string>, c struct<d: map<int,int>>",
        [(None, {"k": None}, ({7: 8},))],
        [
            container_row(".a"),
            container_row(".b"),
            (".b.k", "b", None, "N"),
            container_row(".c"),
            container_row(".c.d"),
            (".c.d.7", "d", "8", "N"),
        ],
    ),
    "a struct whose name flags its fields": (
        f"passName {PERSON_TYPE}",
        [(("Ana", 40),), (("Bo", None),)],
        [
            container_row(".passName"),
            (".passName.firstName", "passName", "Ana", "Y"),
            (".passName.age", ".passName", "40", "Y"),
        ],
    ),
    "a parent keyword alone flags nothing": (
        f"passport {PERSON_TYPE}",
        [(("Ana", 40),)],
        [
            container_row(".passport"),
            (".passport.firstName", "passport", "Ana", "Y"),
            (".passport.age", ".passport", "40", "N"),
        ],
    ),
    "a struct with a null field": (
        f"paxName {NAMES_TYPE}",
        [(("Ana", None),), (("Bo", "Kim"),)],
        [
            container_row(".paxName"),
            (".paxName.firstName", "paxName", "Ana", "Y"),
            (".paxName.lastName", "paxName", "", "Y"),
        ],
    ),
    "strings of a null struct lose its segment": (
        f"paxName {NAMES_TYPE}, phone struct<number:string, ext:int>",
        [(None, None)],
        [
            container_row(".paxName"),
            (".firstName", "paxName", "", "Y"),
            (".lastName", "paxName", "", "Y"),
            container_row(".phone"),
            (".number", "phone", "", "N"),
            (".phone.ext", ".phone", "", "N"),
        ],
    ),
    "arrays of maps and of structs": (
        NESTED_ARRAYS_SCHEMA,
        [
            (
                [{"mobile": "2"}, {"home": "1"}, None, {"home": "3"}],
                [("Ana", "Lee"), ("Bo", "Kim")],
            )
        ],
        [
            container_row(".contactArray"),
            (".contactArray.mobile", "contactArray", "2", "N"),
            (".contactArray.home", "contactArray", "3", "N"),
            container_row(".paxArray"),
            (".paxArray.firstName", "paxArray", "Ana", "Y"),
            (".paxArray.lastName", "paxArray", "Lee", "Y"),
        ],
    ),
    "arrays of nulls": (
        NESTED_ARRAYS_SCHEMA,
        [([None, None], [None, None])],
        [
            container_row(".contactArray"),
            container_row(".paxArray"),
            (".paxArray.firstName", "paxArray", "", "Y"),
            (".paxArray.lastName", "paxArray", "", "Y"),
        ],
    ),
}

FULL_CASES = {
    "a null struct keeps its segment": (
        "phone struct<number:string>",
        [(None,)],
        [container_row(".phone"), (".phone.number", ".phone", "", "Y")],
    ),
    "empty and null elements hide nothing": (
        "a array<string>, b array<array<int>>",
        [([], [None, []]), ([None, "x"], [[None, 4]])],
        [
            container_row(".a"),
            (".a", ".a", "x", "N"),
            container_row(".b"),
            (".b", ".b", "4", "N"),
        ],
    ),
    "keys come from any row": (
        "m map<string,string>",
        [({"a": None},), ({"b": "2"},)],
        [container_row(".m"), (".m.a", ".m", "", "N"), (".m.b", ".m", "2", "N")],
    ),
    "a later null overrides an entry within its array only": (
        "m array<map<string,string>>",
        [([{"a": "1"}, {"a": None}],), ([{"a": "2"}],)],
        [container_row(".m"), (".m.a", ".m", "2", "N")],
    ),
    "all fields under a key are listed": (
        "m map<string,array<struct<dob:date>>>",
        [({"k": []},)],
        [
            container_row(".m"),
            container_row(".m.k", ".m"),
            (".m.k.dob", ".m.k", "", "Y"),
        ],
    ),
}


@pytest.mark.parametrize("case", FIRST_VALUE_CASES)
def test_first_value_inventory(spark, case):
    schema, rows, expected = FIRST_VALUE_CASES[case]
    assert collect_inventory(spark, schema, rows) == expected


@pytest.mark.parametrize("case", FULL_CASES)
def test_full_inventory(spark, case):
    schema, rows, expected = FULL_CASES[case]
    assert_same_rows(collect_inventory(spark, schema, rows, mode=Mode.FULL), expected)


def test_formats_sample_values_as_strings(spark):
    cases = [
        ("boolean", True, "true"),
        ("binary", b"\x00\xff", "00FF"),
        ("decimal(12,2)", Decimal("3.5"), "3.50"),
        ("date", datetime.date(1980, 3, 5), "1980-03-05"),
        (
            "timestamp_ntz",
            datetime.datetime(2025, 1, 2, 3, 4, 5, 60000),
            "2025-01-02 03:04:05.06",
        ),
        ("float", 0.1, "0.1"),
        ("double", 12.0, "12.0"),
        ("double", 1e7, "1.0E7"),
        ("double", 2e23, "2.0E23"),
        ("double", -5e-4, "-5.0E-4"),
        ("double", float("nan"), "NaN"),
    ]
    schema = ", ".join(f"c{index} {case[0]}" for index, case in enumerate(cases))
    actual = collect_inventory(
        spark, schema, [[case[1] for case in cases]], mode=Mode.FULL
    )
    assert [row[2] for row in actual] == [case[2] for case in cases]


@pytest.mark.parametrize("mode", Mode)
def test_output_columns_and_special_characters_in_labels_and_names(spark, mode):
    labels = Labels("sat", 'Holds, "live"', "/it's/${here}\\", None)
    df = spark.createDataFrame([("x",)], "`a.b``c d` string")
    result = inventory(
        df, labels, Keywords.parse("A", "c d", None), order_by="a.b`c d", mode=mode
    )
    assert tuple(result.columns) == INVENTORY_COLUMNS
    assert tuple(result.first()) == (
        *(".a.b`c d", "", "x", "StringType", "sat", "a.b`c d", "b`c d"),
        *('Holds, "live"', "/it's/${here}\\", None, "Y"),
    )


@pytest.mark.parametrize(
    ("budget", "sample"), [(0, ""), (3, ""), (4, "x"), (None, "x")]
)
@pytest.mark.parametrize("order_by", ["id", None])
def test_budget_counts_duplicate_rows(spark, budget, sample, order_by):
    rows = [(1, None), (2, None), (2, None), (3, "x"), (4, "a")]
    assert (
        collect_inventory(
            spark, "id int, v string", rows, budget=budget, order_by=order_by
        )[1][2]
        == sample
    )


def test_large_budget_avoids_take_ordered(spark):
    budget = sampling.MAX_GATHERED_ROWS + 7
    limited_df = sampling.first_rows(
        spark.range(3 * budget).selectExpr("-id AS id"), budget, "id"
    )
    assert tuple(limited_df.selectExpr("count(*)", "max(id)").first()) == (
        budget,
        -2 * budget,
    )
    assert "TakeOrdered" not in physical_plan(limited_df)


@pytest.mark.parametrize("key", ["1", "CAST(NULL AS INT)", "nullif(id % 4, 1)"])
def test_budget_is_exact_with_tied_keys_regardless_of_partitioning(spark, key):
    df = spark.range(50_000).selectExpr(
        f"{key} AS key", "id DIV 2 AS n", "map('k', n) AS m"
    )

    def count_sampled_values(input_df, budget):
        limited_df = sampling.first_rows(input_df, budget, "key")
        return Counter(row.n for row in limited_df.select("n").collect())

    counts = Counter()
    for budget in (
        sampling.MAX_GATHERED_ROWS,
        sampling.MAX_GATHERED_ROWS + 1,
        10_000,
        10_001,
    ):
        previous_counts = counts
        counts = count_sampled_values(df.repartition(budget % 7 + 1), budget)
        assert counts.total() == budget and previous_counts <= counts


def test_large_unordered_budget_keeps_multiple_partitions(spark):
    limited_df = sampling.first_rows(spark.range(0, 50_000, 1, 10), 10_001)
    stats = limited_df.selectExpr("count(*)", "max(id)").first()
    num_partitions = limited_df.selectExpr("spark_partition_id()").distinct().count()
    assert (*stats, num_partitions) == (10_001, 10_000, 3)


def test_tie_breaking_is_independent_of_column_count(spark):
    def get_sample(num_leaves):
        columns = (f"id AS c{n}" for n in range(num_leaves - 1))
        df = spark.range(9, 11).selectExpr("1 AS key", *columns)
        return (
            sampling.leaf_samples(df, "key")
            .filter("field_path = '.c0'")
            .first()
            .sample_data
        )

    assert get_sample(sampling.MAX_AGGREGATED_LEAVES) == get_sample(
        sampling.MAX_AGGREGATED_LEAVES + 1
    )


def test_nested_map_values_are_traversed_and_masked(spark):
    # Synthetic passport data.
    df = spark.sql(
        """SELECT map('passport', struct('ZZ1' AS num, DATE '2033-01-02' AS expiry)) AS docs,
                  map('seat', 5) AS fees"""
    )
    masked_df = mask_samples(inventory(df)).filter("name LIKE '.%.%'")
    assert_same_rows(
        masked_df.selectExpr(
            "name", "SAMPLE_DATA", "left(DATA_TYPE, 11)", "PERSONAL_DATA"
        ),
        [
            (".docs.passport", "", "StructType(", "-"),
            (".docs.passport.num", "***", "StringType", "Y"),
            (".docs.passport.expiry", "2033-01-02", "DateType", "N"),
            (".fees.seat", "5", "IntegerType", "N"),
        ],
    )


def test_ties_use_smallest_value_and_null_keys_sort_first(spark):
    rows = [(1, 10, "b"), (1, 9, "a"), (2, 0, "0"), (None, None, "z")]
    actual = collect_inventory(spark, "id int, n int, s string", rows, order_by="id")
    assert [row[2] for row in actual] == ["1", "9", "z"]


def test_wide_table_samples_first_non_null_values(spark):
    num_columns = 120
    assert num_columns > sampling.MAX_AGGREGATED_LEAVES
    column_exprs = (
        f"if(id % 100 = {j}, id, NULL) AS `c.{j}`" for j in range(num_columns)
    )
    summary = leaf_summary(
        spark.range(250).selectExpr("id", *column_exprs), "id"
    ).collect()
    expected_samples = ["0", *map(str, range(100)), *[""] * (num_columns - 100)]
    assert [row.sample_data for row in summary] == expected_samples
    assert [row.filled_rows for row in summary[:101]] == [250, *[3] * 50, *[2] * 50]


@pytest.mark.parametrize("file_type", ["avro", "parquet"])
def test_saved_dataset_inventory_matches_dataframe_inventory(
    spark, tmp_path, file_type
):
    df = spark.range(9, 0, -1).selectExpr(
        "id", "struct(id AS dob) AS pax", "map('k', 'v') AS m"
    )
    write_dataset(df, file_type, path := str(tmp_path / "data"))
    labels = Labels("sat", "type", path, "system")
    result = inventory_dataset(spark, Dataset(file_type, labels, 5))
    assert result.collect() == inventory(df, labels, budget=5, order_by="id").collect()


@pytest.mark.parametrize("file_type", ["avro", "parquet"])
def test_empty_dataset_lists_schema_fields(spark, tmp_path, file_type):
    empty_df = spark.createDataFrame([], "UUID string, HOLD_ID string")
    write_dataset(empty_df, file_type, path := str(tmp_path / "data"))
    result = inventory_dataset(
        spark, Dataset(file_type, Labels(modelled_path=path), 100)
    )
    expected = [(".UUID", "", "N"), (".HOLD_ID", "", "N")]
    assert_same_rows(result.select("name", "SAMPLE_DATA", "PERSONAL_DATA"), expected)


@pytest.mark.parametrize(
    ("order", "sample"), [(RowOrder.FIRST_COLUMN, "1"), (RowOrder.SCAN, "9")]
)
def test_row_order(spark, tmp_path, order, sample):
    write_dataset(spark.range(9, 0, -1, 1), "parquet", path := str(tmp_path / "data"))
    dataset = Dataset("parquet", Labels(modelled_path=path), 2)
    assert (
        inventory_dataset(spark, dataset, row_order=order).first().SAMPLE_DATA == sample
    )


@pytest.mark.parametrize("order", RowOrder)
@pytest.mark.parametrize(("budget", "sample"), [(0, ""), (12_000, ""), (12_001, "x")])
def test_dataset_budget_is_exact_for_each_row_order(
    spark, tmp_path, order, budget, sample
):
    df = spark.range(0, 15_000, 1, 1).selectExpr(
        "id", "if(id >= 12000, 'x', NULL) AS late"
    )
    write_dataset(df, "parquet", path := str(tmp_path / "data"))
    dataset = Dataset("parquet", Labels(modelled_path=path), budget)
    assert (
        inventory_dataset(spark, dataset, row_order=order).collect()[1].SAMPLE_DATA
        == sample
    )


def test_merges_parquet_schemas_across_files(spark, tmp_path):
    spark.sql("SELECT 1 AS id, struct(40 AS age) AS pax").write.parquet(
        str(tmp_path), "append"
    )
    spark.sql("SELECT 2 AS id, struct('Z1' AS num) AS pax").write.parquet(
        str(tmp_path), "append"
    )
    assert_same_rows(
        leaf_summary(read_dataset(spark, "parquet", str(tmp_path)), "id"),
        [
            (".id", "IntegerType", 2, "1", "N"),
            (".pax.age", "IntegerType", 1, "40", "N"),
            (".pax.num", "StringType", 1, "Z1", "Y"),
        ],
    )


@pytest.mark.parametrize(
    ("file_type", "table", "budget", "error"),
    [
        ("avro", "absent", 1, FileNotFoundError),
        ("parquet", "absent", 1, FileNotFoundError),
        ("av", "flight_holds", 1, UnknownFileType),
        ("Parquet", "flight_holds", 1, UnknownFileType),
        ("parquet", "flight_holds", None, InvalidBudgetError),
        ("parquet", "flight_holds", -1, InvalidBudgetError),
    ],
)
def test_invalid_dataset_entry_raises(
    spark, small_lake, file_type, table, budget, error
):
    labels = Labels(modelled_path=f"{small_lake}/{table}.parquet")
    with pytest.raises(error):
        inventory_dataset(spark, Dataset(file_type, labels, budget))
