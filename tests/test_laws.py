"""Laws the analyses promise, checked on the extracts with Spark-made variations."""

from __future__ import annotations

from pyspark.sql import functions as F

from crashlens.plans import breakdowns, feed_jobs, quality
from crashlens.plans import questions as q
from crashlens.sources.tables import crash_tables, read_feed_lines
from tests.conftest import as_bag, sf_dir


def bag(df):
    return as_bag(tuple(r) for r in df.collect())


def test_other_genders_never_change_male_fatalities(spark):
    t = crash_tables(spark, sf_dir("odd"))
    extra = t.persons.withColumn("PRSN_GNDR_ID", F.lit("FEMALE")).withColumn("DEATH_CNT", F.lit(9))
    assert bag(q.male_fatality_crashes(t.persons)) == bag(q.male_fatality_crashes(t.persons.unionByName(extra)))


def test_charge_case_and_spacing_never_matter(spark):
    t = crash_tables(spark, sf_dir("odd"))
    # ASCII letters are lower-cased; 'İ' is left alone, since lower-casing it adds a combining dot.
    lowered = F.translate(F.regexp_replace("CHARGE", " ", "   "), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    messy = t.charges.withColumn("CHARGE", F.concat(F.lit("  "), lowered, F.lit("\t")))
    assert bag(breakdowns.charge_text_counts(t.charges)) == bag(breakdowns.charge_text_counts(messy))


def test_profile_rows_add_up_to_table_rows(spark):
    t = crash_tables(spark, sf_dir("odd"))
    profile = quality.category_value_profile(t.units, t.persons)
    sums = {(r.table_name, r.column_name): r.total for r in profile.groupBy("table_name", "column_name").agg(F.sum("rows").alias("total")).collect()}
    units, persons = t.units.count(), t.persons.count()
    assert all(v == (units if k[0] == "units" else persons) for k, v in sums.items())
    # Text columns other than CRASH_ID and VIN: 26 in units, 20 in persons.
    assert len(sums) == 26 + 20


def test_severity_counts_add_up(spark):
    t = crash_tables(spark, sf_dir("odd"))
    table = breakdowns.persons_by_severity_and_restraint(t.persons)
    cols = ["killed", "incapacitating", "non_incapacitating", "possible", "not_injured", "other"]
    total = table.select(sum(F.col(c) for c in cols).alias("n")).agg(F.sum("n")).first()[0]
    assert total == t.persons.count()


def test_redelivery_leaves_upserts_unchanged(spark):
    d = sf_dir("sf0.01")
    t = crash_tables(spark, d)
    feed = read_feed_lines(spark, d)
    again = feed.unionByName(feed.withColumn("arrived_at", F.col("arrived_at") + F.expr("INTERVAL 3 DAYS")))
    assert bag(feed_jobs.units_feed_upsert(t.units, feed)) == bag(feed_jobs.units_feed_upsert(t.units, again))
    assert bag(feed_jobs.persons_feed_upsert(t.persons, feed)) == bag(feed_jobs.persons_feed_upsert(t.persons, again))


def test_doubling_a_table_doubles_its_repeats(spark):
    t = crash_tables(spark, sf_dir("odd"))
    doubled = {name: df.unionByName(df) for name, df in t.all().items()}
    before = {r.table_name: r for r in quality.duplicate_rows_report(t.all()).collect()}
    after = {r.table_name: r for r in quality.duplicate_rows_report(doubled).collect()}
    for name, r in before.items():
        assert after[name].rows == 2 * r.rows
        assert after[name].distinct_rows == r.distinct_rows
        assert after[name].repeated_rows == 2 * r.rows - r.distinct_rows
