"""Generic operators on small hand-built tables, with null and repeated rows."""

import pytest
from pyspark.sql import functions as F

from starforge.operators import columns, mutation, predicates, quality, relational
from starforge.schemas import schema


@pytest.fixture()
def people(spark):
    rows = [(1, "a", 10), (2, "b", None), (3, None, 0), (3, None, 0), (4, "d", 40)]
    return spark.createDataFrame(rows, "id long, name string, score int")


def test_predicates(spark, people):
    assert predicates.filter_not_equal(people, "name", "a").count() == 4  # nulls kept
    assert predicates.filter_equals(people, {"id": 3, "score": 0}).count() == 2
    assert predicates.rows_with_nulls(people).count() == 3
    assert predicates.drop_null_rows(people).count() == 2
    zeros = predicates.zero_to_null(people, ["score"]).filter(F.col("score").isNull()).count()
    assert zeros == 3
    changed = people.alias("l").join(people.alias("r"), "id").select(
        predicates.attributes_changed("l", "r", ["name", "score"]).alias("c")
    )
    assert changed.filter("c").count() == 0  # null equals null


def test_columns(spark, people):
    with pytest.raises(ValueError):
        columns.drop_columns(people, ["nope"])
    assert columns.rename_columns(people, {"name": "n"}).columns == ["id", "n", "score"]
    target = schema("id long, name string, score int, note string, grade int")
    filled = columns.apply_defaults(people, target, {"grade": F.lit(7)})
    assert filled.columns == target.fieldNames()
    assert {r.grade for r in filled.collect()} == {7} and {r.note for r in filled.collect()} == {None}
    cast = columns.assignment_cast(spark.createDataFrame([(2.5,), (-2.5,)], "x double"), schema("x int"))
    assert [r.x for r in cast.collect()] == [3, -3]
    upper = columns.map_columns(people, ["name"], F.upper)
    assert {r.name for r in upper.collect()} == {"A", "B", None, "D"}


def test_joins_and_sets(spark, people):
    other = spark.createDataFrame([(1, "a"), (3, None), (9, "z")], "id long, name string")
    assert relational.semi_join_tuple(people, other, ["id", "name"]).count() == 1  # null never matches
    assert relational.semi_join_in(people, "id", other, "id").count() == 3
    exists = relational.semi_join_exists(people.alias("p"), other.alias("o"), F.col("p.id") == F.col("o.id"),
                                         F.col("p.score") > 5)
    assert [r.id for r in exists.collect()] == [1]
    kept = relational.delete_using(people.alias("p"), other.alias("o"), F.col("p.id") == F.col("o.id"))
    assert sorted(r.id for r in kept.collect()) == [2, 4]
    assert relational.union_distinct(people.select("name"), other.select("name")).count() == 5
    tagged = relational.union_tagged([(people.select("id"), "x"), (other.select("id"), "y")], "src")
    assert tagged.count() == 7
    diff = relational.except_distinct(people.select("id", "name"), other.select("id", "name"))
    assert sorted(r.id for r in diff.collect()) == [2, 4]  # (3, null) removed: nulls equal here
    assert [r.name for r in relational.sorted_distinct(people, "name").collect()] == ["a", "b", "d", None]
    assert [r.id for r in relational.head_rows(people, ["score", "id"], 2).collect()] == [2, 3]


def test_mutation_and_checks(spark, people):
    updated = mutation.update_where(people, F.col("id") == 1, {"score": F.col("score") + 1, "name": "x"})
    assert {(r.id, r.name, r.score) for r in updated.collect() if r.id == 1} == {(1, "x", 11)}
    assert mutation.delete_where(people, F.col("score") > 5).count() == 3  # null condition keeps the row
    assert mutation.insert_values(people, [(5, "e", 1)]).count() == 6
    pk = quality.check_primary_key(people, "people", "id").collect()
    assert [(r.key_value, r.problem, r.copies) for r in pk] == [("3", "repeated", 2)]
    parent = spark.createDataFrame([(1,), (2,)], "id long")
    orphans = sorted((r.value, r.rows) for r in quality.check_foreign_key(people, "people", "id", parent, "id").collect())
    assert orphans == [(3, 2), (4, 1)]
    with pytest.raises(quality.IntegrityError):
        quality.require_empty(quality.check_primary_key(people, "people", "id"), "keys")
    long_text = spark.createDataFrame([(1, "x" * 300, 123456789.5), (2, "ok", 1.0)], "id long, t string, d double")
    bad = quality.type_violations(long_text, schema("t string, d decimal(10,2)"), "id", 255).collect()
    assert sorted((r.column_name, r.problem, r.value_length) for r in bad) == [("d", "overflow", None), ("t", "too_long", 300)]


def test_aggregates_and_scalar_lookup(spark, people):
    from starforge.operators import aggregates

    ext = {r.id: (r.min_score, r.max_score) for r in aggregates.group_extremes(people, ["id"], ["score"]).collect()}
    assert ext[2] == (None, None) and ext[3] == (0, 0)
    assert {r.id: r.n for r in aggregates.count_where(people, ["id"], F.col("score") > 5, "n").collect()}[2] == 0
    assert aggregates.distinct_rows(people, ["id", "name"]).count() == 4
    lookup = spark.createDataFrame([(1, "one"), (3, "three"), (None, "none")], "id long, label string")
    assert sorted(r.id for r in relational.scalar_lookup_join(people, lookup, ["id"]).collect()) == [1, 3, 3]
    with pytest.raises(quality.IntegrityError):
        relational.scalar_lookup_join(people, lookup.unionByName(lookup), ["id"])


def test_insert_select_and_clustered_write(spark, scratch):
    from starforge.sources.tables import TableStore, insert_select, write_clustered

    store = TableStore(spark, scratch)
    target = schema("k long, v int, note string")
    insert_select(store, "t", spark.createDataFrame([(1, 2.5)], "k long, v double"), target)
    insert_select(store, "t", spark.createDataFrame([(2, -2.5, "x")], "k long, v double, note string"), target)
    assert sorted(tuple(r) for r in store.read("t").collect()) == [(1, 3, None), (2, -3, "x")]
    df = spark.range(100).select((F.col("id") % 3).alias("day"), F.col("id").alias("car"))
    write_clustered(df, f"{scratch}/c", ["day"], ["car"])
    back = spark.read.parquet(f"{scratch}/c")
    assert back.count() == 100 and back.filter("day = 1").count() == 33
