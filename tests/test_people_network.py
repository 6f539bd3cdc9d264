"""People and movies as a network: influence, likeness, and people under several ids, against brute force."""

import re
import unicodedata

import numpy as np
import pytest

from reelhouse.plans import similarity
from reelhouse.plans.influence import crew_influence
from reelhouse.plans.people import person_master_ids
from reelhouse.plans.similarity import similar_movies


def _influence(crew):
    """Solve the equations of the influence as a matrix."""
    people = sorted({p for _, p in crew})
    movies = {p: {m for m, q in crew if q == p} for p in people}
    weights = np.array([[len(movies[p] & movies[q]) if p != q else 0 for p in people] for q in people], dtype=float)
    total = weights.sum(axis=1, keepdims=True)
    steps = np.where(total > 0, weights / np.maximum(total, 1), 1 / len(people))
    solved = np.linalg.solve(np.eye(len(people)) - 0.85 * steps.T, np.full(len(people), 0.15 / len(people)))
    return dict(zip(people, solved)), movies


@pytest.mark.parametrize("seed", [1, 2])
def test_influence_solves_the_equations(spark, scratch, seed):
    rng = np.random.default_rng(seed)
    crew = {(f"tt{m}", f"nm{p}") for m in range(40) for p in rng.zipf(1.5, rng.integers(1, 6)) % 60}
    crew |= {("tt100", "nm900"), ("tt101", "nm901"), ("tt101", "nm902"), ("tt102", "nm903"), ("tt102", "nm901")}  # one person alone, and a chain
    expected, movies = _influence(crew)
    named = spark.createDataFrame([(p, p.upper()) for p in expected], "person_id string, person_name string")
    rows = spark.createDataFrame([*crew, *list(crew)[:9]], "title_id string, person_id string")
    got = {r.person_id: r for r in crew_influence(rows, named, scratch + "/run").collect()}
    assert set(got) == set(expected)
    assert sum(r.influence for r in got.values()) == pytest.approx(1, rel=1e-3)
    for person, value in expected.items():
        assert got[person].influence == pytest.approx(value, rel=1e-3)
        partners = {q for q in expected if q != person and movies[q] & movies[person]}
        assert (got[person].movies, got[person].partners, got[person].person_name) == (len(movies[person]), len(partners), person.upper())


def test_influence_without_links_or_people(spark, scratch):
    named = spark.createDataFrame([("a", "A"), ("b", "B")], "person_id string, person_name string")
    alone = spark.createDataFrame([("t1", "a"), ("t2", "b")], "title_id string, person_id string")
    assert {r.influence for r in crew_influence(alone, named, scratch + "/alone").collect()} == {0.5}
    assert crew_influence(alone.limit(0), named, scratch + "/none").count() == 0


@pytest.mark.parametrize("busy", [1000, 8])
def test_similar_movies_match_brute_force(spark, scratch, busy):
    rng = np.random.default_rng(3)
    cast = {(f"tt{m:03}", f"nm{p}") for m in range(60) for p in rng.integers(0, 40, rng.integers(1, 6))}
    # Three people with many movies, often together and often the only ones that two movies share.
    cast |= {(f"tt{m:03}", f"busy{p}") for p in range(3) for m in rng.choice(70, 30, replace=False)}
    people = {}
    for movie, person in cast:
        people.setdefault(movie, set()).add(person)
    expected = set()
    for movie, own in people.items():
        near = sorted((-len(own & other) / len(own | other), name) for name, other in people.items() if name != movie and own & other)
        expected |= {(movie, rank, name, name.upper(), len(own & people[name]), -s) for rank, (s, name) in enumerate(near[:4], 1)}
    credits = spark.createDataFrame([*cast, *list(cast)[:5], ("tt001", None), ("other", "nm1")], "title_id string, person_id string")
    movies = spark.createDataFrame([(m, m.upper()) for m in [*people, "tt999"]], "title_id string, primary_title string")
    assert set(map(tuple, similar_movies(credits, movies, scratch + "/run", k=4, busy=busy).collect())) == expected


def test_pairs_of_movies_are_dealt_to_tasks_by_their_number(spark, scratch, monkeypatch):
    monkeypatch.setattr(similarity, "PAIRS_PER_TASK", 1_000, raising=False)
    credits = spark.range(100).selectExpr("concat('tt', id) AS title_id", "'nm1' AS person_id")
    movies = credits.selectExpr("title_id", "title_id AS primary_title")
    similar = similar_movies(credits, movies, scratch + "/run")
    # 100 rows, but 10,000 pairs.
    assert re.search(r"hashpartitioning\(title_id#\d+, 11\), REPARTITION_BY_NUM", similar._jdf.queryExecution().toString())
    assert similar.count() == 1_000


def _near(a, b):
    """At most one code point replaced, put in or left out."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_people_under_several_ids_get_one(spark, scratch):
    rows = [
        ("nm3", "José  Álvarez", 1970), ("nm2", " jose alvarez", 1970), ("nm9", "Jose Alvares", 1970), ("nm5", "Jose Alvare", 1970), ("nm4", "José Álvarez", 1971),
        ("nm7", "Ann", None), ("nm8", "Ann", None), ("nm10", "\\N", 1970), ("nm11", "\\N", 1970), ("nm12", None, 1970), ("nm13", " \t", 1970), ("nm14", "", 1970),
        ("nm20", "abc", 1950), ("nm21", "acb", 1950), ("nm22", "ab", 1950), ("nm23", "x", 1951), ("nm24", "y", 1951), ("nm25", "李小龍", 1940), ("nm26", "李小龙", 1940),
    ]
    rng = np.random.default_rng(4)
    rows += [(f"nm{100 + i}", "".join(rng.choice(list("abÀ "), 5)), int(rng.integers(1960, 1963))) for i in range(150)]

    def fold(name):
        plain = "".join(c for c in unicodedata.normalize("NFKD", name or "") if unicodedata.category(c) != "Mn")
        return "" if name == "\\N" else " ".join(plain.lower().split())

    master = {i: i for i, _, _ in rows}
    links = [(a, b) for a, x, v in rows for b, y, w in rows if v is not None and v == w and fold(x) and fold(y) and _near(fold(x), fold(y))]
    for _ in range(len(rows)):
        before = dict(master)
        for a, b in links:
            master[a] = master[b] = min(master[a], master[b])
        if before == master:
            break
    got = {r.person_id: (r.master_id, r.ids) for r in person_master_ids(spark.createDataFrame(rows, "person_id string, primary_name string, birth_year int"), scratch + "/run").collect()}
    assert got == {i: (m, list(master.values()).count(m)) for i, m in master.items()}
    assert got["nm3"] == ("nm2", 4) and got["nm8"] == ("nm8", 1)
