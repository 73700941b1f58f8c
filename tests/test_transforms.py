"""Column transforms, the transform chain and the required-field filter."""

import pytest
from pyspark.sql import functions as F

from scrubline.operators import transforms as T
from scrubline.plans.chain import deidentify_records

SCHEMA = "PatientId int, PatientName string, City string, PostCode string, Disease string"

# Roll-up groups in priority order, as the shipped configuration has them.
GROUPS = [
    ("North England", ["Liverpool", "Manchester", "Birmingham"]),
    ("Mid-West England", ["Oxford", "Cambridge", "York"]),
    ("South England & Wales", ["Bristol", "Sheffield", "Cardiff", "Swansea", "Newport"]),
]
STEPS = [
    {"name": "Region", "type": "Rollup", "mapping": GROUPS},
    {"name": "PatientName", "type": "Replace", "new_value": "XXXXX"},
    {"name": "PostCode", "type": "RemoveLastSection"},
]


def one_col(spark, values, name="PostCode"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


@pytest.mark.parametrize(
    "value, expected",
    [
        ("AB1 2CD", "AB1"),
        ("AB1 ", "AB1"),
        ("A B C", "A"),
        ("AB12CD", "AB12CD"),
        (" AB1 2CD", " AB1 2CD"),
        ("AB1\t2CD", "AB1\t2CD"),
        ("AB1 2CD", "AB1 2CD"),
        ("", ""),
        (" ", " "),
        ("ab1 2cd", "ab1"),
        (None, None),
    ],
)
def test_keep_first_section(spark, value, expected):
    out = T.keep_first_section(one_col(spark, [value]), "PostCode").collect()
    assert out[0]["PostCode"] == expected


def test_keep_first_section_matches_rule_on_generated_text(spark):
    from hypothesis import given, settings, strategies as st

    alphabet = st.sampled_from(list("AB1 \t x"))

    @settings(max_examples=1, deadline=None)
    @given(st.lists(st.text(alphabet, max_size=8), min_size=1, max_size=200))
    def check(values):
        got = [r["PostCode"] for r in T.keep_first_section(one_col(spark, values), "PostCode").collect()]
        want = [v[: v.index(" ")] if " " in v and v.index(" ") > 0 else v for v in values]
        assert got == want

    check()


@pytest.mark.parametrize(
    "city, region",
    [
        ("Birmingham", "North England"),
        ("York", "Mid-West England"),
        ("Sheffield", "South England & Wales"),
        ("London", "South England & Wales"),
        ("oxford", "South England & Wales"),
        ("York ", "South England & Wales"),
        (" York", "South England & Wales"),
        ("", "South England & Wales"),
        (None, "South England & Wales"),
    ],
)
def test_rollup(spark, city, region):
    out = T.rollup_values(one_col(spark, [city], "City"), "City", "Region", GROUPS).collect()
    assert out[0]["Region"] == region


def test_rollup_earliest_group_wins(spark):
    groups = [("First", ["A", "B"]), ("Second", ["B", "C"])]
    out = T.rollup_values(one_col(spark, ["A", "B", "C", "D"], "City"), "City", "Region", groups, "Other")
    assert [r["Region"] for r in out.collect()] == ["First", "First", "Second", "Other"]


def test_mask_constant_keeps_position_and_overwrites_everything(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "Ann " * 1000, "z")], "id int, PatientName string, c string")
    out = T.mask_constant(df, "PatientName", "XXXXX")
    assert out.columns == ["id", "PatientName", "c"]
    assert {r["PatientName"] for r in out.collect()} == {"XXXXX"}
    assert T.mask_constant(out, "PatientName", "XXXXX").collect() == out.collect()


def test_require_fields_keeps_empty_names_and_repeats(spark):
    # Made-up rows for the test.
    rows = [(1, "a", None, None, None), (1, "a", None, None, None), (2, "", "c", "p", "d"), (None, "b", "c", "p", "d"), (3, None, "c", "p", "d")]
    df = spark.createDataFrame(rows, SCHEMA)
    out = T.require_fields(df, ["PatientId", "PatientName"])
    assert sorted(out.collect()) == sorted([r for r in df.collect() if r["PatientId"] is not None and r["PatientName"] is not None])
    assert sorted(T.require_fields(out, ["PatientId", "PatientName"]).collect()) == sorted(out.collect())


def test_chain_on_two_records(spark):
    # Made-up patients for the test.
    df = spark.createDataFrame([(71, "Wren Tallow", "Truro", "TR9 4ZZ", "Cancer"), (72, "Ash Pollard", "York", "YO7 0QQ", "Diabetes")], SCHEMA)
    out = T.apply_transforms(df, STEPS).collect()
    assert [tuple(r) for r in out] == [
        (71, "XXXXX", "Truro", "TR9", "Cancer", "South England & Wales"),
        (72, "XXXXX", "York", "YO7", "Diabetes", "Mid-West England"),
    ]


def test_chain_order_does_not_matter_and_empty_chain_is_identity(spark):
    df = spark.createDataFrame([(1, "n", "York", "Y1 2AB", "Cancer"), (1, "n", "York", "Y1 2AB", "Cancer"), (None, None, None, None, None)], SCHEMA)
    forward = T.apply_transforms(df, STEPS)
    backward = T.apply_transforms(df, list(reversed(STEPS)))
    assert sorted(map(tuple, forward.collect()), key=repr) == sorted(map(tuple, backward.select(*forward.columns).collect()), key=repr)
    assert T.apply_transforms(df, []).collect() == df.collect()


def test_chain_runs_on_a_stream(spark, tmp_path):
    df = spark.createDataFrame([(1, "n", "York", "Y1 2AB", "Cancer"), (2, None, "Leeds", "L1", "Cancer")], SCHEMA)
    df.write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(SCHEMA).parquet(str(tmp_path / "in"))
    q = deidentify_records(stream, STEPS).writeStream.format("memory").queryName("chain_stream").trigger(availableNow=True).start()
    q.awaitTermination()
    got = spark.sql("SELECT * FROM chain_stream").collect()
    assert [tuple(r) for r in got] == [(1, "XXXXX", "York", "Y1", "Cancer", "Mid-West England")]


def test_unknown_type_and_missing_column_raise(spark):
    df = one_col(spark, ["x"], "City")
    with pytest.raises(T.TransformConfigError):
        T.apply_transforms(df, [{"name": "City", "type": "Hash"}])
    with pytest.raises(T.TransformConfigError):
        T.apply_transforms(df, [{"name": "PostCode", "type": "RemoveLastSection"}])


def test_steps_from_json_config(spark):
    config = {
        "transforms": [
            {"name": "Region", "type": "Rollup", "mapping": {label: members for label, members in GROUPS}},
            {"name": "PatientName", "type": "Replace", "new_value": "XXXXX"},
            {"name": "PostCode", "type": "RemoveLastSection"},
        ]
    }
    df = spark.createDataFrame([(1, "n", "Liverpool", "L1 1AA", "Cancer")], SCHEMA)
    assert tuple(T.apply_transforms(df, T.steps_from_config(config)).first()) == (1, "XXXXX", "Liverpool", "L1", "Cancer", "North England")


def test_custom_registry_kind(spark):
    df = one_col(spark, ["abc"], "City")
    upper = {"Upper": lambda d, s: d.withColumn(s["name"], F.upper(s["name"]))}
    assert T.apply_transforms(df, [{"name": "City", "type": "Upper"}], upper).first()["City"] == "ABC"


def test_steps_table_and_lookup(spark, sf001):
    steps_df = spark.read.parquet(f"{sf001}/transform_steps.parquet")
    steps = T.steps_from_table(steps_df)
    assert [s["type"] for s in steps] == ["Rollup", "Replace", "RemoveLastSection"]
    lookup = dict(T.rollup_lookup_table(steps_df).collect())
    assert lookup == {m: label for label, members in GROUPS for m in members}


@pytest.mark.parametrize("n", [3, 12])
def test_null_label_means_the_same_for_few_and_many_groups(spark, n):
    # Made-up groups, one without a label.
    groups = [(None, ["c0"])] + [(f"G{i}", [f"c{i}"]) for i in range(1, n)]
    rows = T.rollup_values(one_col(spark, ["c0", "c1", "zz"], "City"), "City", "Region", groups, "Other").collect()
    assert [r["Region"] for r in rows] == [None, "G1", "Other"]


def test_many_overlapping_groups(spark):
    # Made-up groups: twelve labels, members overlapping between neighbours.
    groups = [(f"G{i}", [f"c{i}", f"c{i + 1}", f"x{i}"]) for i in range(12)]
    values = [f"c{i}" for i in range(14)] + ["x3", "C1", " c1", "", None]
    many = T.rollup_values(one_col(spark, values, "City"), "City", "Region", groups, "Other").collect()
    assert dict((r["City"], r["Region"]) for r in many if r["City"])["c1"] == "G0"
    assert [r["Region"] for r in many[-3:]] == ["Other", "Other", "Other"]


def test_rollup_matches_a_plain_lookup_on_generated_groups(spark):
    from hypothesis import given, settings, strategies as st

    member = st.sampled_from(["a", "b", "c", "A", "a ", "", "d", "e"])
    groups = st.lists(st.tuples(st.sampled_from([f"L{i}" for i in range(12)]), st.lists(member, max_size=4)), max_size=11)

    @settings(max_examples=4, deadline=None)
    @given(groups, st.lists(st.one_of(st.none(), member), min_size=1, max_size=30))
    def check(mapping, values):
        first = {}
        for label, members in mapping:
            for m in members:
                first.setdefault(m, label)
        got = [r["Region"] for r in T.rollup_values(one_col(spark, values, "City"), "City", "Region", mapping, "Other").collect()]
        assert got == [first.get(v, "Other") if v is not None else "Other" for v in values]

    check()
