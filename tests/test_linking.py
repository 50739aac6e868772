"""Tolerant linking and identity clusters against brute-force Python versions.

All names, numbers and IDs below are made up for the tests.
"""

import collections
import unicodedata

from rosterlink.plans import linking
from rosterlink.plans.clusters import identity_clusters, shared_groups

PROFILE_SCHEMA = ("row_id long, figure_name string, figure_id string, district_id string, "
                  "url string")
REGISTRY_SCHEMA = "nr_cpf_candidato string, nm_candidato string, nr_candidato string, nm_ue string"

PROFILES = [
    (1, "Luiz de Souza", "101", "Sao Paulo", "https://x.example/a"),
    (2, "LUÍS DE SOUSA", "101", "SÃO PAULO", "https://x.example/b"),
    (3, "Anna Mello", "202", "Federal District", "ne"),
    (4, "ANA MELO", "202", "Federal District", "ne"),
    (5, "Rita Lima", "303", "Para", None),
    (6, "Rita Lima", "303", "Para", None),
    (7, "Nobody Here", "999", "Para", "https://x.example/c"),
    (8, None, "101", "Sao Paulo", "https://x.example/d"),
    (9, "Bruno Dias", None, "Para", "https://x.example/e"),
    (10, "Carla Nunes", "404", "Para", "https://x.example/f"),
    (11, "Duda Reis", "505", "Para", "https://x.example/g"),
]
ELIGIBLE = [
    ("00000000001", "LUIS DE SOUZA", "101", "SAO PAULO"),
    ("00000000002", "ANA MELO", "202", "DISTRITO FEDERAL"),
    ("00000000003", "RITA LIMA", "303", "PARÁ"),
    ("00000000004", "CARLA NUNES", "404", "PARA"),
    ("00000000005", "DUDA REIS", "505", "PARA"),
]
INELIGIBLE = [("00000000009", "CARLA NUNES", "404", "PARA")]
ALIASES = [("Federal District", "Distrito Federal", "state")]


def py_key(text):
    if text is None:
        return None
    out = []
    for ch in text.lower():
        base = unicodedata.normalize("NFD", ch)[0]
        out.append({"ß": "ss", "æ": "ae", "ø": "o", "ł": "l"}.get(ch, base))
    s = "".join(out).replace("s", "").replace("z", "")
    s = s.replace("ll", "l").replace("nn", "n")
    return "".join(c for c in s if not c.isspace())


def brute_link(profiles, eligible, ineligible, aliases):
    alias = {py_key(a): py_key(c) for a, c, _ in aliases}
    elig = collections.defaultdict(list)
    for pid, name, num, state in eligible:
        elig[(py_key(name), num, py_key(state))].append(pid)
    inel = {(py_key(name), num, py_key(state)) for _, name, num, state in ineligible}
    rows = []
    for rid, name, num, state, url in profiles:
        key = (py_key(name), num, py_key(state))
        for link_pass in (1, 2):
            if link_pass == 2:
                key = (key[0], key[1], alias.get(key[2], key[2]))
            if None in key:
                hit_inel, ids = False, []
            else:
                hit_inel, ids = key in inel, elig.get(key, [])
            if hit_inel or ids or link_pass == 2:
                break
        if hit_inel:
            rows.append([rid, None, link_pass, "ineligible", num, url])
        elif not ids:
            rows.append([rid, None, 2, "unmatched", num, url])
        else:
            rows += [[rid, pid, link_pass, None, num, url] for pid in ids]
    firsts = {}
    for r in rows:
        if r[1] is not None:
            k = (r[1], r[4], r[5])
            firsts[k] = min(firsts.get(k, r[0]), r[0])
    kept = collections.Counter(k[0] for k in firsts)
    out = []
    for rid, pid, lp, status, num, url in rows:
        if status is None:
            if firsts[(pid, num, url)] != rid:
                status = "repeat"
            else:
                status = "accepted" if kept[pid] == 1 else "review"
        out.append((rid, pid, lp, status))
    return collections.Counter(out)


def frames(spark):
    p = spark.createDataFrame(PROFILES, PROFILE_SCHEMA)
    e = spark.createDataFrame(ELIGIBLE, REGISTRY_SCHEMA)
    i = spark.createDataFrame(INELIGIBLE, REGISTRY_SCHEMA)
    a = spark.createDataFrame(ALIASES, "alias string, canonical string, field string")
    return p, e, i, a


def test_link_backlog_matches_brute_force(spark):
    p, e, i, a = frames(spark)
    got = collections.Counter(
        tuple(r) for r in linking.link_backlog(p, e, i, a)
        .select("row_id", "nr_cpf_candidato", "link_pass", "status").collect())
    assert got == brute_link(PROFILES, ELIGIBLE, INELIGIBLE, ALIASES)


def test_link_backlog_gives_every_line_a_status(spark):
    p, e, i, a = frames(spark)
    links = linking.link_backlog(p.repartition(3), e, i, a).collect()
    assert {r["row_id"] for r in links} == {r[0] for r in PROFILES}
    assert {r["status"] for r in links} <= set(linking.STATUSES)
    by_row = {r["row_id"]: r["status"] for r in links}
    assert by_row[10] == "ineligible" and by_row[7] == "unmatched" and by_row[8] == "unmatched"
    assert (by_row[3], by_row[4]) == ("accepted", "repeat")
    assert (by_row[1], by_row[2]) == ("review", "review")
    assert sorted([by_row[5], by_row[6]]) == ["accepted", "repeat"]


def test_similar_names_within_two_edits(spark):
    report = spark.createDataFrame(
        [(1, "ritalina", "303", "para"), (2, "ritalima", "303", "para"),
         (3, "xxxxxxx", "303", "para")], "row_id long, name_key string, figure_id string, "
        "state_key string")
    _, e, _, _ = frames(spark)
    got = {tuple(r) for r in linking.similar_names(report, e).collect()}
    assert got == {(1, "00000000003", 1), (2, "00000000003", 0)}


def brute_clusters(lines):
    parent = {r[0]: r[0] for r in lines}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    groups = collections.defaultdict(list)
    for rid, name, num, state, url in lines:
        if url is not None and url.lower() != "ne":
            groups[("u", url)].append(rid)
        key = (py_key(name), num, py_key(state))
        if None not in key:
            groups[("k",) + key].append(rid)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    roots = {r: find(r) for r in parent}
    sizes = collections.Counter(roots.values())
    return {r: (root, sizes[root]) for r, root in roots.items()}


def test_identity_clusters_match_union_find(spark):
    chain = [(20 + i, f"Chain {i}", str(i), "Para", f"https://x.example/chain{i // 2}")
             for i in range(9)]
    chain += [(40 + i, f"Chain {i + 1}", str(i + 1), "Para", None) for i in range(8)]
    lines = PROFILES + chain
    df = spark.createDataFrame(lines, PROFILE_SCHEMA)
    got = {r["row_id"]: (r["cluster_id"], r["size"]) for r in identity_clusters(df).collect()}
    assert got == brute_clusters(lines)


def test_only_lines_that_share_something_stay_in_groups(spark):
    member = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b"), (3, "c"), (4, "d"), (2, "d")], "row_id long, group string")
    assert sorted(map(tuple, shared_groups(member).collect())) == [(1, 1), (2, 1), (2, 2), (4, 2)]
