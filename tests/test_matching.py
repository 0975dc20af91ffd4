"""Mistyped vehicle numbers and doubly entered crashes against comparisons of all pairs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

from crashlens.plans.matching import crashes_entered_twice, mistyped_vins, valid_vins_one_edit_away

LETTERS = "0123456789ABCDEFGHJKLMNPRSTUVWXYZ"
VALUES = {c: int(c) if c.isdigit() else int("12345678123457923456789"["ABCDEFGHJKLMNPRSTUVWXYZ".index(c)]) for c in LETTERS}


def made_up_vin(rng: random.Random) -> str:
    """A number made up for the test, with the right check digit."""
    signs = [rng.choice(LETTERS) for _ in range(17)]
    total = sum(w * VALUES[c] for w, c in zip([8, 7, 6, 5, 4, 3, 2, 10, 0, 9, 8, 7, 6, 5, 4, 3, 2], signs))
    signs[8] = "0123456789X"[total % 11]
    return "".join(signs)


def one_edit_apart(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_mistyped_vins_match_all_pairs(spark):
    rng = random.Random(12)
    valid = [made_up_vin(rng) for _ in range(30)] + ["11111111911111111"[:8] + "1" + "11111111"]
    valid = [v for v in valid if len(set(v)) > 1]
    typed = []
    for vin in valid * 3:
        i, sign = rng.randrange(17), rng.choice("AZ09oIq ")
        typed += [vin[:i] + sign + vin[i + 1 :], vin[:i] + vin[i + 1 :], vin[:i] + sign + vin[i:], vin[:i] + sign + vin[i + 2 :]]
    odd = ["", "short", "0" * 17, valid[0].lower(), valid[1][:9], "x" * 400, None]
    rows = valid * 2 + typed + odd
    units = spark.createDataFrame([(v, "c") for v in rows], "VIN string, CRASH_ID string")

    def is_valid(v: str) -> bool:
        if len(v) != 17 or set(v) - set(LETTERS) or len(set(v)) == 1:
            return False
        return v[8] == "0123456789X"[sum(w * VALUES[c] for w, c in zip([8, 7, 6, 5, 4, 3, 2, 10, 0, 9, 8, 7, 6, 5, 4, 3, 2], v)) % 11]

    n = Counter(v for v in rows if v is not None)
    good = [v for v in n if is_valid(v)]
    expected = set()
    for v in n:
        if not is_valid(v) and v != "0" * 17:
            found = [g for g in good if one_edit_apart(v, g)]
            expected |= {(v, g, n[v], n[g]) for g in found} or {(v, None, n[v], None)}
    got = [tuple(r) for r in mistyped_vins(units).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    assert mistyped_vins(units.limit(0)).count() == 0


def test_malformed_vins_name_all_their_valid_neighbours(spark):
    """Only malformed numbers are expanded, so those that are valid take part once each."""
    vin = made_up_vin(random.Random(5))
    typed = [vin[:3] + "o" + vin[4:], vin[:8] + "A" + vin[9:], vin[:5] + vin[6:], vin[:12] + vin[12] + vin[12:], vin[:2] + "oo" + vin[4:]]
    typed.append(vin[:10] + LETTERS[(LETTERS.index(vin[10]) + 1) % 9] + vin[11:])

    def is_valid(v: str) -> bool:
        total = sum(w * VALUES.get(c, 0) for w, c in zip([8, 7, 6, 5, 4, 3, 2, 10, 0, 9, 8, 7, 6, 5, 4, 3, 2], v))
        return len(v) == 17 and not set(v) - set(LETTERS) and v[8] == "0123456789X"[total % 11]

    expected = set()
    for t in typed:
        edits = {t[:i] + c + t[j:] for i in range(len(t) + 1) for j in (i, i + 1) for c in ["", *LETTERS]}
        expected |= {(t, e) for e in edits if is_valid(e)}
    found = valid_vins_one_edit_away(spark.createDataFrame([(t,) for t in typed], "VIN string"))
    assert {tuple(r) for r in found.collect()} == expected and found.count() < 60 * len(typed)


def test_doubly_entered_crashes_match_all_pairs(spark):
    rng = random.Random(3)
    vins = [made_up_vin(rng) for _ in range(25)]
    things = ["FENCE", "fence", "POLE", "MAILBOX", None]
    # One number stands in a third of all crashes.
    units = [(f"c{rng.randrange(150):03d}", vins[0] if rng.random() < 0.3 else rng.choice(vins)) for _ in range(420)]
    units += [(f"c{i:03d}", v) for i in (7, 8, 9) for v in vins] + [(None, vins[0]), ("c001", None), ("c900", "0" * 17), ("c901", "0" * 17)]
    damages = [(f"c{rng.randrange(160):03d}", rng.choice(things)) for _ in range(120)] + [(None, "FENCE")]
    members = defaultdict(set)
    for crash, vin in units:
        if crash and vin and vin != "0" * 17:
            members[crash].add(("vin", vin))
    for crash, thing in damages:
        if crash and thing and crash in {c for c, _ in units}:
            members[crash].add(("property", thing))
    for likeness in (0.5, 0.75, 0.3):
        expected = set()
        for a, b in combinations(sorted(members), 2):
            shared = Counter(kind for kind, _ in members[a] & members[b])
            share = shared.total() / len(members[a] | members[b])
            if shared["vin"] and share >= likeness:
                expected.add((a, b, shared["vin"], shared["property"], round(share, 9)))
        found = crashes_entered_twice(
            spark.createDataFrame(units, "CRASH_ID string, VIN string"), spark.createDataFrame(damages, "CRASH_ID string, DAMAGED_PROPERTY string"), likeness
        ).collect()
        assert len(found) == len(expected) and {(*r[:4], round(r[4], 9)) for r in found} == expected
