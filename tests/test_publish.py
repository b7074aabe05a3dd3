"""Views of the catalogue against plain Python over the same made-up rows."""

import random
from collections import defaultdict
from decimal import Decimal

import pytest

from reelkeep.plans import publish
from reelkeep.sources.tables import declared_schema


def catalogue_rows():
    rng = random.Random(21)
    titles = [f"t{i:02}" for i in range(30)]
    people = [f"n{i:02}" for i in range(25)]

    def pairs(n):
        return sorted({(rng.choice(titles), rng.choice(people)) for _ in range(n)})

    credits = [(t, i, rng.choice(people), rng.choice(["actor", "director", "Actor", "self"]), None, None)
               for t in titles[:20] for i in range(rng.randint(0, 5))]
    # One title credits everybody in the last third of the people.
    credits += [("t29", i, p, "self", None, None) for i, p in enumerate(people[16:])]
    episodes = [(t, rng.choice(titles[:4]), rng.choice([None, 1, 2]), i) for i, t in enumerate(titles[4:25])]
    return {
        "title_basics": [(t, "movie", rng.choice(["A", "\\N", "É"]), rng.choice(["A", "b"]), False, 1990, None, None)
                         for t in titles],
        "name_basics": [(p, f"Name {p}", None, None) for p in people],
        "basics_genres": sorted({(t, "A", rng.choice("xyZ")) for t in titles for _ in range(2)}),
        "akas": [(t, i, rng.choice(["A", "a", "\\N", "Ω"]), None, False) for t in titles[:25] for i in range(2)],
        "crew_directors": pairs(30), "crew_writers": pairs(30),
        "name_known_for": [(p, t) for t, p in pairs(60)],
        "episodes": episodes, "principals": credits,
        "ratings": [(t, Decimal(rng.choice(["7.5", "9.0", "3.1"])), rng.choice([0, 5, 10])) for t in titles[3:]],
    }


@pytest.fixture(scope="module")
def rows():
    return catalogue_rows()


@pytest.fixture(scope="module")
def tables(spark, rows):
    return {name: spark.createDataFrame(data, declared_schema(name)) for name, data in rows.items()}


def test_filmographies(tables, rows):
    roles = defaultdict(set)
    for t, _, p, category, *_ in rows["principals"]:
        roles[p, t].add(category)
    for name, role in (("crew_directors", "director"), ("crew_writers", "writer")):
        for t, p in rows[name]:
            roles[p, t].add(role)
    known, title = set(rows["name_known_for"]), {r[0]: r for r in rows["title_basics"]}
    rating = {t: (r, v) for t, r, v in rows["ratings"]}
    expected = [(p, t, f"Name {p}", title[t][2], 1990, sorted(own), (p, t) in known, *rating.get(t, (None, None)))
                for (p, t), own in sorted(roles.items())]
    assert sorted(map(tuple, publish.filmographies(tables).collect())) == expected


def test_series_guide(tables, rows):
    rating, seasons = {t: (r, v) for t, r, v in rows["ratings"] if v > 0}, defaultdict(list)
    for t, parent, season, _ in rows["episodes"]:
        seasons[parent, season].append(t)
    title = {r[0]: r[2] for r in rows["title_basics"]}
    expected = {}
    for (parent, season), own in seasons.items():
        rated = [(-rating[t][0], -rating[t][1], t) for t in own if t in rating]
        votes = sum(-v for _, v, _ in rated)
        mean = float(sum(r * v for r, v, _ in rated)) / votes if rated else None
        expected[parent, season] = (title[parent], len(own), len(rated), votes, mean, min(rated)[2] if rated else None)
    got = {(r[0], r[1]): tuple(r)[2:] for r in publish.series_guide(tables).collect()}
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key][:4] + got[key][5:] == values[:4] + values[5:]
        assert got[key][4] == pytest.approx(values[4])


def test_title_pages(tables, rows):
    title = {r[0]: r for r in rows["title_basics"]}
    parent = {t: title[p][2] for t, p, *_ in rows["episodes"]}
    rating = {t: (r, v) for t, r, v in rows["ratings"]}

    def people(crew, t):
        return [(p, f"Name {p}") for other, p in rows[crew] if other == t]

    for page in publish.title_pages(tables).collect():
        t = page.tconst
        names = {title[t][2], title[t][3], *[a[2] for a in rows["akas"] if a[0] == t]} - {"\\N"}
        assert page.names == sorted(names)
        assert page.genres == sorted(g for other, _, g in rows["basics_genres"] if other == t)
        assert [tuple(p) for p in page.directors] == people("crew_directors", t)
        assert [tuple(p) for p in page.writers] == people("crew_writers", t)
        assert page.series_title == parent.get(t)
        assert page.credits == sum(c[0] == t for c in rows["principals"])
        assert (page.averagerating, page.numvotes) == rating.get(t, (None, None))
        title.pop(t)
    assert not title


@pytest.mark.parametrize("start", ["n03", "n20", "nobody"])
def test_collaboration_distance(tables, rows, start):
    cast = defaultdict(set)
    for t, _, p, *_ in rows["principals"]:
        cast[t].add(p)
    people = set().union(*cast.values())
    distance = {start: 0} if start in people else {}
    for step in range(1, len(people)):
        near = {p for own in cast.values() if any(distance.get(q) == step - 1 for q in own) for p in own}
        distance |= {p: step for p in near if p not in distance}
    got = {r.nconst: tuple(r)[1:] for r in publish.collaboration_distance(tables["principals"], start).collect()}
    assert got.keys() == people
    for person, (steps, via_title, via_person) in got.items():
        assert steps == distance.get(person)
        links = [(t, q) for t, own in cast.items() if person in own for q in own
                 if steps and distance.get(q) == steps - 1]
        assert (via_title, via_person) == min(links, default=(None, None))
