"""Compare schema traversal with a Python reference on random nested schemas, names and rows."""

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from lakecensus.operators.field_records import first_value_records, full_records
from lakecensus.operators.flatten import filled_paths, leaf_values
from tests import brute_force as slow
from tests.support import assert_same_rows

FIELD_NAMES = ["a", "b c", "x`y", "p.q", "it's", "dob", "value", "_item2", "é"]
MAP_KEYS = ["", "k", "K", "o'k"]
SCALAR_STRATEGIES = {
    StringType(): st.sampled_from(["", "x", " y "]),
    IntegerType(): st.integers(-9, 9),
    LongType(): st.integers(-(2**63), 2**63 - 1),
    BooleanType(): st.booleans(),
    DoubleType(): st.floats(),
}


def struct_types(members):
    fields = st.dictionaries(
        st.sampled_from(FIELD_NAMES), members, min_size=1, max_size=3
    )
    return fields.map(
        lambda by_name: StructType([StructField(*f) for f in by_name.items()])
    )


def data_types(depth, nested_map_values):
    scalars = st.sampled_from(list(SCALAR_STRATEGIES))
    if depth == 0:
        return scalars
    children = data_types(depth - 1, nested_map_values)
    maps = (children if nested_map_values else scalars).map(
        lambda t: MapType(StringType(), t)
    )
    return st.one_of(struct_types(children), children.map(ArrayType), maps, scalars)


def values_of(dtype):
    if isinstance(dtype, StructType):
        non_null = st.fixed_dictionaries({f.name: values_of(f.dataType) for f in dtype})
    elif isinstance(dtype, ArrayType):
        non_null = st.lists(values_of(dtype.elementType), max_size=3)
    elif isinstance(dtype, MapType):
        non_null = st.dictionaries(
            st.sampled_from(MAP_KEYS), values_of(dtype.valueType), max_size=3
        )
    else:
        non_null = SCALAR_STRATEGIES[dtype]
    return st.integers(0, 3).flatmap(lambda draw: st.none() if draw == 3 else non_null)


@st.composite
def tables(draw, nested_map_values=True):
    schema = StructType().add("id", IntegerType())
    for name in FIELD_NAMES[:5]:
        schema.add(name, draw(data_types(3, nested_map_values)))
    row_strategy = st.fixed_dictionaries(
        {field.name: values_of(field.dataType) for field in schema}
    )
    rows = draw(st.lists(row_strategy, max_size=4))
    return schema, [{**row, "id": row_id} for row_id, row in enumerate(rows)]


# Skip shrinking of failing examples because it would take hundreds of Spark jobs.
hypothesis_settings = settings(
    max_examples=15,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


@hypothesis_settings
@given(tables(nested_map_values=False))
def test_first_value_records(spark, table):
    schema, rows = table
    records_df = first_value_records(spark.createDataFrame(rows[::-1], schema), "id")
    assert_same_rows(
        records_df.drop("field_no"), slow.first_value_records(rows, schema)
    )


@hypothesis_settings
@given(tables())
def test_full_records(spark, table):
    schema, rows = table
    records_df = full_records(spark.createDataFrame(rows[::-1], schema), "id")
    actual_df = records_df.select("name", "sample_data", "data_type")
    assert_same_rows(actual_df, slow.full_records(rows, schema))


@hypothesis_settings
@given(tables())
def test_leaf_values_and_filled_paths(spark, table):
    schema, rows = table
    df = spark.createDataFrame(rows, schema)
    expected = [
        (row["id"], *value) for row in rows for value in slow.values(row, schema)
    ]
    assert_same_rows(
        leaf_values(df, ["id"]).select("id", "field_path", "value_text"), expected
    )
    assert_same_rows(filled_paths(df, ["id"]), {value[:2] for value in expected})
