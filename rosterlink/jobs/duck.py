"""DuckDB spellings of the text rules, for the reference SQL of each job.

The reference SQL restates what a job returns in plain SQL over the same
tables, so tests can compare the Spark result with an independent
formulation. These helpers return SQL expression text.
"""

from __future__ import annotations

from rosterlink.functions.text import (EXPANDED_LETTERS, FOLD_FROM, FOLD_TO, MARKED_LATIN, OFFICE_RULES,
                                       PROFILE_OFFICE_RULES, WHITESPACE_CLASS,
                                       WORD_SEPARATOR_CLASS)

WS = WHITESPACE_CLASS
SEP = WORD_SEPARATOR_CLASS


def q(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def fold(x: str) -> str:
    out = f"regexp_replace({x}, {q(MARKED_LATIN.replace('IsLatin', 'Latin'))}, '\\1', 'g')"
    out = f"translate({out}, {q(FOLD_FROM)}, {q(FOLD_TO)})"
    for letter, plain in EXPANDED_LETTERS:
        out = f"replace({out}, {q(letter)}, {q(plain)})"
    return out


def match_key(x: str) -> str:
    out = f"translate({fold(f'lower({x})')}, 'sz', '')"
    out = f"replace(replace({out}, 'll', 'l'), 'nn', 'n')"
    return f"regexp_replace({out}, {q('[' + WS + ']')}, '', 'g')"


def trim_ws(x: str) -> str:
    return f"regexp_replace({x}, {q(f'^[{WS}]+|[{WS}]+$')}, '', 'g')"


def title(x: str) -> str:
    ch = f"substr({x}, i, 1)"
    prev = f"substr({x}, i - 1, 1)"
    return (f"CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform("
            f"range(1, length({x}) + 1), lambda i: CASE WHEN i = 1 OR regexp_matches({prev}, "
            f"{q('^[' + SEP + ']$')}) THEN upper({ch}) ELSE lower({ch}) END), '') END")


def lower_particles(x: str) -> str:
    pattern = q(f"(^|[{SEP}])D([oe])([{SEP}]|$)")
    once = f"regexp_replace({x}, {pattern}, '\\1d\\2\\3', 'g')"
    return f"regexp_replace({once}, {pattern}, '\\1d\\2\\3', 'g')"


def replace_chain(x: str, rules) -> str:
    for old, new in rules:
        x = f"replace({x}, {q(old)}, {q(new)})"
    return x


def registry_state(x: str) -> str:
    return trim_ws(f"replace({lower_particles(title(x))}, 'Distrito Federal', 'Federal District')")


def profile_state(x: str) -> str:
    f = fold(x)
    return f"CASE WHEN contains({f}, 'BRASIL') THEN 'Brasil' ELSE {f} END"


def registry_office(x: str) -> str:
    t = title(x)
    vice = f"CASE WHEN contains({t}, 'Vice') THEN 'Vice-Presidente' ELSE {t} END"
    return replace_chain(vice, OFFICE_RULES)


def batch_office(x: str) -> str:
    return replace_chain(title(x), OFFICE_RULES)


def profile_office(x: str) -> str:
    return replace_chain(x, PROFILE_OFFICE_RULES)


def state_code(x: str) -> str:
    return f"replace(nullif(regexp_extract({x}, 'ed:.*'), ''), 'ed:', '')"


LATEST = "(SELECT max(DT_SNAPSHOT) FROM registry)"


def date(d: str) -> str:
    return f"DATE '{d}'"


def prepared_registry_ctes(snapshot: str = LATEST, prefix: str = "prep") -> str:
    """CTEs ``{prefix}_snap``, ``{prefix}`` (the prepared registry) of one snapshot."""
    status = trim_ws("DS_SITUACAO_CANDIDATURA")
    return f"""{prefix}_snap AS (SELECT * FROM registry WHERE DT_SNAPSHOT = {snapshot}),
{prefix}_kept AS (
  SELECT * FROM {prefix}_snap
  WHERE {status} = 'APTO' AND DS_CARGO <> 'VICE-GOVERNADOR' AND NOT contains(DS_CARGO, 'SUPLENTE')),
{prefix} AS (
  SELECT NR_CPF_CANDIDATO AS nr_cpf_candidato, NR_CANDIDATO AS nr_candidato,
         NM_CANDIDATO AS nm_candidato, NM_URNA_CANDIDATO AS nm_urna_candidato, NM_UE AS nm_ue,
         DS_CARGO AS ds_cargo, SG_PARTIDO AS sg_partido, NM_PARTIDO AS nm_partido,
         {registry_state('NM_UE')} AS nome_ue, {registry_office('DS_CARGO')} AS nome_cargo
  FROM {prefix}_kept
  WHERE NR_CPF_CANDIDATO IN (
    SELECT NR_CPF_CANDIDATO FROM {prefix}_kept GROUP BY NR_CPF_CANDIDATO HAVING count(*) = 1))"""


def lookup_ctes(src: str, out: str) -> str:
    """One tolerant pass over ``src`` (row_id, figure_id, url, name_key, state_key)."""
    return f"""{out}_f AS (
  SELECT s.*, EXISTS (SELECT 1 FROM ik WHERE ik.name_key = s.name_key
                      AND ik.figure_id = s.figure_id AND ik.state_key = s.state_key) AS inel
  FROM {src} s),
{out} AS (
  SELECT f.*, ek.nr_cpf_candidato AS id FROM {out}_f f
  LEFT JOIN ek ON NOT f.inel AND ek.name_key = f.name_key AND ek.figure_id = f.figure_id
              AND ek.state_key = f.state_key)"""


def backlog_link_ctes() -> str:
    """CTEs ending in ``linked`` (both passes) and ``links`` (with status)."""
    status = trim_ws("DS_SITUACAO_CANDIDATURA")
    return f"""{prepared_registry_ctes()},
inel_rows AS (SELECT * FROM prep_snap WHERE {status} = 'INAPTO'),
inel AS (SELECT * FROM inel_rows WHERE NR_CPF_CANDIDATO IN (
  SELECT NR_CPF_CANDIDATO FROM inel_rows GROUP BY 1 HAVING count(*) = 1)),
ek AS (SELECT {match_key('nm_candidato')} AS name_key, nr_candidato AS figure_id,
              {match_key('nm_ue')} AS state_key, nr_cpf_candidato FROM prep),
ik AS (SELECT DISTINCT {match_key('NM_CANDIDATO')} AS name_key, NR_CANDIDATO AS figure_id,
              {match_key('NM_UE')} AS state_key FROM inel),
lines AS (SELECT DISTINCT ON (row_id) * FROM profiles),
pk AS (SELECT row_id, figure_id, url, figure_name, district_id,
              {match_key('figure_name')} AS name_key, {match_key('district_id')} AS state_key
       FROM lines),
{lookup_ctes('pk', 'p1')},
ak AS (SELECT {match_key('alias')} AS alias_key, min({match_key('canonical')}) AS canonical_key
       FROM name_aliases WHERE field = 'state' GROUP BY 1),
retry AS (SELECT p1.row_id, p1.figure_id, p1.url, p1.figure_name, p1.district_id, p1.name_key,
                 coalesce(ak.canonical_key, p1.state_key) AS state_key
          FROM p1 LEFT JOIN ak ON ak.alias_key = p1.state_key
          WHERE NOT p1.inel AND p1.id IS NULL),
{lookup_ctes('retry', 'p2')},
linked AS (
  SELECT *, 1 AS link_pass FROM p1 WHERE inel OR id IS NOT NULL
  UNION ALL SELECT *, 2 AS link_pass FROM p2),
firsts AS (SELECT id, figure_id, url, min(row_id) AS row_id FROM linked
           WHERE id IS NOT NULL GROUP BY id, figure_id, url),
decided AS (SELECT f.id, f.row_id, CASE WHEN count(*) OVER (PARTITION BY f.id) = 1
                   THEN 'accepted' ELSE 'review' END AS st FROM firsts f),
links AS (
  SELECT l.*, CASE WHEN l.inel THEN 'ineligible' WHEN l.id IS NULL THEN 'unmatched'
                   WHEN d.st IS NULL THEN 'repeat' ELSE d.st END AS status
  FROM linked l LEFT JOIN decided d ON d.id = l.id AND d.row_id = l.row_id)"""
