"""Hand-built rows: NULLs, ties, repeats, letter case and thresholds.

Columns not given are NULL.  All values are invented for the tests.
"""

from __future__ import annotations

from crashlens.plans import refined
from crashlens.plans import questions as q
from crashlens.sources.schemas import TABLE_SCHEMAS
from tests.conftest import as_bag


def table(spark, name, columns, rows):
    schema = TABLE_SCHEMAS[name]
    full = []
    for r in rows:
        values = dict(zip(columns, r))
        full.append(tuple(values.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)


def rows(df):
    return as_bag(tuple(r) for r in df.collect())


def test_male_fatality_threshold_is_strict_and_sums_rows(spark):
    persons = table(spark, "persons", ["CRASH_ID", "PRSN_GNDR_ID", "DEATH_CNT"], [
        ("a", "MALE", 2), ("a", "MALE", 1), ("a", "MALE", -1), ("b", "MALE", 2), ("b", "FEMALE", 1),
        (None, "MALE", 3), ("c", "male", 5), ("d", "MALE", None),
    ])
    # a sums to 3, the NULL crash forms its own group with 3; b stays at 2.
    assert rows(q.male_fatality_crashes(persons)) == as_bag([(2,)])


def test_empty_input_counts_zero(spark):
    empty_p = table(spark, "persons", [], [])
    empty_u = table(spark, "units", [], [])
    assert rows(q.male_fatality_crashes(empty_p)) == as_bag([(0,)])
    assert rows(q.two_wheeler_count(empty_u)) == as_bag([(0,)])
    assert rows(q.licensed_hit_and_run(empty_p, empty_u)) == as_bag([(0,)])
    assert q.top_state_non_female(empty_p).count() == 0


def test_two_wheelers_case_sensitive_with_repeats(spark):
    units = table(spark, "units", ["VEH_BODY_STYL_ID"], [
        ("MOTORCYCLE",), ("MOTORCYCLE",), ("POLICE MOTORCYCLE",), ("motorcycle",), (None,), (" Motorcycle",),
    ])
    assert rows(q.two_wheeler_count(units)) == as_bag([(3,)])


def test_fatal_airbag_makes_use_own_unit_and_exact_type(spark):
    persons = table(spark, "persons", ["CRASH_ID", "UNIT_NBR", "PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID", "PRSN_AIRBAG_ID"], [
        ("a", 1, "DRIVER", "KILLED", "NOT DEPLOYED"),
        ("a", 2, "DRIVER OF MOTORCYCLE TYPE VEHICLE", "KILLED", "NOT DEPLOYED"),
        ("b", 1, "DRIVER", "KILLED", "NOT DEPLOYED"),
        ("b", 1, "DRIVER", "KILLED", "NOT DEPLOYED"),
    ])
    units = table(spark, "units", ["CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID"], [
        ("a", 1, "NA"), ("a", 2, "M"), ("b", 1, None), ("b", 1, None), ("b", 2, "Z"),
    ])
    # b's repeated driver row meets b's repeated unit row: 2 x 2 pairs for the NULL make.
    assert [tuple(r) for r in q.top_makes_fatal_no_airbag(persons, units).collect()] == [(None, 4), ("NA", 1)]


def test_licensed_hit_and_run_counts_pairs(spark):
    persons = table(spark, "persons", ["CRASH_ID", "UNIT_NBR", "PRSN_TYPE_ID", "DRVR_LIC_CLS_ID"], [
        ("a", 1, "DRIVER", "CLASS C"), ("a", 1, "DRIVER", None), ("a", 1, "DRIVER", "UNKNOWN"),
        (None, 1, "DRIVER", "CLASS C"),
    ])
    units = table(spark, "units", ["CRASH_ID", "UNIT_NBR", "VEH_HNR_FL"], [
        ("a", 1, "Y"), ("a", 1, "Y"), (None, 1, "Y"), ("a", 1, "N"),
    ])
    assert rows(q.licensed_hit_and_run(persons, units)) == as_bag([(2,)])
    assert rows(refined.distinct_hit_and_run_units(persons, units)) == as_bag([(1,)])


def test_top_state_counts_people_not_crashes(spark):
    persons = table(spark, "persons", ["CRASH_ID", "PRSN_GNDR_ID", "DRVR_LIC_STATE_ID"], [
        ("a", "MALE", "S2"), ("a", "UNKNOWN", "S2"), ("a", "FEMALE", "S2"), ("b", "MALE", "S1"),
        ("c", None, "S1"), ("d", None, "S1"),
    ])
    assert [tuple(r) for r in q.top_state_non_female(persons).collect()] == [("S2", 2)]
    by_crash = rows(refined.crashes_without_female_by_state(persons))
    assert by_crash == as_bag([("S1", 3)])


def test_injury_rank_null_term_voids_row_and_ties_break_by_name(spark):
    units = table(spark, "units", ["VEH_MAKE_ID", "INCAP_INJRY_CNT", "NONINCAP_INJRY_CNT", "POSS_INJRY_CNT", "DEATH_CNT"], [
        ("A", 99, 0, None, 0), ("B", 9, 0, 0, 0), ("C", 0, 8, 0, 0), ("D", 0, 0, 7, 0), ("E", 0, 0, 0, 7), ("F", 1, 1, 1, 1),
    ])
    assert [tuple(r) for r in q.makes_by_injury_rank(units).orderBy("rn").collect()] == [("D", 3), ("E", 4), ("F", 5)]
    # Total harm reads TOT_INJRY_CNT and DEATH_CNT, missing counts as zero: E 7, F 1, the rest 0.
    harm = {r.VEH_MAKE_ID: (r.harm, r.rn) for r in refined.makes_by_total_harm(units).collect()}
    assert harm == {"E": (7, 1), "F": (1, 2), "A": (0, 3), "B": (0, 4), "C": (0, 5), "D": (0, 6)}


def test_ethnicity_pairs_every_unit_of_the_crash_and_keeps_ties(spark):
    persons = table(spark, "persons", ["CRASH_ID", "UNIT_NBR", "PRSN_ETHNICITY_ID"], [("a", 1, "G1"), ("a", 2, None)])
    units = table(spark, "units", ["CRASH_ID", "UNIT_NBR", "VEH_BODY_STYL_ID"], [("a", 1, "VAN"), ("a", 2, None)])
    assert rows(q.top_ethnicity_by_body_style(persons, units)) == as_bag(
        [("VAN", "G1", 1), ("VAN", None, 1), (None, "G1", 1), (None, None, 1)]
    )
    assert rows(refined.top_ethnicity_by_body_style_own_unit(persons, units)) == as_bag(
        [("VAN", "G1", 1), (None, None, 1)]
    )


def test_pile_up_pairs_are_counted_not_built(spark):
    # One crash with 40 units and 30 persons: 1200 person-unit pairs.
    persons = table(spark, "persons", ["CRASH_ID", "UNIT_NBR", "PRSN_ETHNICITY_ID"], [("p", i, "G") for i in range(30)])
    units = table(spark, "units", ["CRASH_ID", "UNIT_NBR", "VEH_BODY_STYL_ID"], [("p", i, "CAR") for i in range(40)])
    assert rows(q.top_ethnicity_by_body_style(persons, units)) == as_bag([("CAR", "G", 1200)])


def test_alcohol_zips_exact_result_and_null_zip(spark):
    persons = table(spark, "persons", ["PRSN_ALC_RSLT_ID", "DRVR_ZIP"], [
        ("Positive", None), ("Positive", None), ("Positive", "07001"), ("POSITIVE", "07001"), ("Positive ", "07001"),
    ])
    assert [tuple(r) for r in q.top_alcohol_zips(persons).collect()] == [(None, 2), ("07001", 1)]


def test_insured_severe_no_property(spark):
    damages = table(spark, "damages", ["CRASH_ID", "DAMAGED_PROPERTY"], [
        ("a", None), ("a", None), ("c", "NONE"), ("d", None), ("e", None),
    ])
    units = table(spark, "units", ["CRASH_ID", "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID", "VEH_BODY_STYL_ID", "FIN_RESP_TYPE_ID"], [
        ("a", "L 5", "L 10", "PICKUP", "NA"), ("a", "NA", "NA", "CARGO VAN", "BOND"),
        ("b", "L 5", "L 5", "CAR", "BOND"), ("c", "L 5", "L 5", "CAR", "BOND"),
        ("d", "L 5", "L 4 OF 9", "CAR", "BOND"), ("e", None, "L 5", "CAR", "BOND"),
    ])
    assert rows(q.insured_severe_no_property(damages, units)) == as_bag([(1,)])
    # Same unit must be insured and severe; b has no damages rows and c's NONE shows no property.
    assert rows(refined.insured_severe_no_property_same_unit(units, damages)) == as_bag([(2,)])


def test_speeding_answers(spark):
    charges = table(spark, "charges", ["CRASH_ID", "UNIT_NBR", "PRSN_NBR", "CHARGE"], [
        ("a", 1, 1, "SPEEDING"), ("a", 1, 1, "UNSAFE SPEED"), ("b", 1, 1, "SPEEDING"), ("c", 1, 1, "SPEEDING"),
        ("c", 1, 1, "speeding"), (None, 1, 1, "SPEEDING"), (None, 1, 1, "SPEEDING"),
    ])
    persons = table(spark, "persons", ["CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_TYPE_ID", "DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID"], [
        ("a", 1, 1, "DRIVER", "DRIVER LICENSE", "S1"), ("b", 1, 1, "DRIVER", "DRIVER LICENSE", None),
        ("c", 1, 1, "DRIVER", "DRIVER LICENSE", "S1"),
    ])
    units = table(spark, "units", ["CRASH_ID", "UNIT_NBR", "VEH_COLOR_ID", "VEH_MAKE_ID"], [
        ("a", 1, "RED", "M"), ("b", 1, "RED", "M"), ("c", 1, None, "M"),
    ])
    assert [tuple(r) for r in q.top_speeding_states(charges, persons).collect()] == [("S1", 3), (None, 1)]
    assert [tuple(r) for r in q.top_vehicle_colors(units).collect()] == [("RED", 2), (None, 1)]
    assert rows(q.speeding_persons(charges)) == as_bag([("a", 1, 1), ("b", 1, 1), ("c", 1, 1), (None, 1, 1)])
    assert [tuple(r) for r in q.top_makes_speeding(charges, persons, units).collect()] == [("M", 1)]


def test_top_k_ties_break_by_key_with_null_last(spark):
    units = table(spark, "units", ["VEH_COLOR_ID"], [(c,) for c in ["B", "A", None, "C", "C", "B", "A", None]])
    assert [tuple(r) for r in q.top_vehicle_colors(units, k=3).collect()] == [("A", 2), ("B", 2), ("C", 2)]


def test_results_do_not_depend_on_partitioning(spark):
    units = table(spark, "units", ["CRASH_ID", "UNIT_NBR", "VEH_COLOR_ID", "VEH_MAKE_ID", "VEH_BODY_STYL_ID"], [
        (f"c{i % 7}", i % 3, ["RED", "BLU", None][i % 3], f"M{i % 5}", ["CAR", "VAN"][i % 2]) for i in range(200)
    ])
    persons = table(spark, "persons", ["CRASH_ID", "UNIT_NBR", "PRSN_ETHNICITY_ID"], [
        (f"c{i % 7}", i % 3, ["W", "B", None][i % 4 % 3]) for i in range(150)
    ])
    one = rows(q.top_ethnicity_by_body_style(persons.coalesce(1), units.coalesce(1)))
    many = rows(q.top_ethnicity_by_body_style(persons.repartition(13), units.repartition(11)))
    assert one == many
