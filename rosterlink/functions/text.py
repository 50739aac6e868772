"""Column expressions for cleaning names and labels.

Every function here takes and returns a ``pyspark.sql.Column`` built only from
built-in Spark functions, so it runs inside whole-stage code generation and is
applied to whole columns at once. NULL input gives NULL output throughout.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Characters with the Unicode White_Space property, as the body of a regex
# character class. Both Java regexes and RE2 read the \x{...} escapes.
WHITESPACE_CLASS = (
    r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
    r"\x{202F}\x{205F}\x{3000}"
)

# The same characters listed one by one, for literal (non-regex) functions.
WHITESPACE_CHARS = ("\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B)))
                    + "\u2028\u2029\u202f\u205f\u3000")

# A word starts at the beginning of the text or after white space or a hyphen.
WORD_SEPARATOR_CLASS = WHITESPACE_CLASS + "-"

# Latin letters whose diacritic is a stroke or bar and so has no canonical
# decomposition, with the plain letter each folds to.
STROKED_LETTERS = "ØO øo ŁL łl ĐD đd ĦH ħh ŦT ŧt ıi ĿL ŀl"

# Latin letters that fold to two letters.
EXPANDED_LETTERS = (("Æ", "AE"), ("æ", "ae"), ("Œ", "OE"), ("œ", "oe"),
                    ("ß", "ss"), ("ẞ", "SS"), ("Ĳ", "IJ"), ("ĳ", "ij"))


# Marks that follow their Latin letter in decomposed text; other scripts keep theirs.
MARKED_LATIN = r"(\p{IsLatin})[\x{0300}-\x{036F}]+"


def _decomposable_latin() -> tuple[str, str]:
    """Latin letters that decompose into a plain or stroked letter plus combining marks.

    The table is derived from the Unicode decomposition of Latin-1 Supplement,
    Latin Extended-A and -B and Latin Extended Additional, rather than listed.
    """
    src, dst = [], []
    stroked = {pair[0]: pair[1] for pair in STROKED_LETTERS.split()}
    for block in (range(0x00C0, 0x0250), range(0x1E00, 0x1F00)):
        for cp in block:
            ch = chr(cp)
            parts = unicodedata.normalize("NFD", ch)
            base = stroked.get(parts[0], parts[0])
            if (len(parts) > 1 and base.isascii() and base.isalpha()
                    and all(unicodedata.combining(m) for m in parts[1:])):
                src.append(ch)
                dst.append(base)
    for pair in STROKED_LETTERS.split():
        src.append(pair[0])
        dst.append(pair[1])
    return "".join(src), "".join(dst)


def _expanded_with_marks() -> tuple[tuple[str, str], ...]:
    """Letters that fold to two, and the same letters with a diacritic."""
    plain = dict(EXPANDED_LETTERS)
    marked = [(chr(cp), plain[base]) for cp in range(0x00C0, 0x0250)
              if (base := unicodedata.normalize("NFD", chr(cp))[0]) in plain and base != chr(cp)]
    return (*EXPANDED_LETTERS, *marked)


EXPANDED_LETTERS = _expanded_with_marks()
FOLD_FROM, FOLD_TO = _decomposable_latin()


def _key_table() -> tuple[str, str]:
    """Folding plus deletion of s and z in one translate table.

    Letters to delete come last with no counterpart, which ``translate``
    reads as deletion.
    """
    keep_src, keep_dst, drop = [], [], ["s", "z"]
    for src, dst in zip(FOLD_FROM, FOLD_TO):
        (drop.append(src) if dst in "sz" else (keep_src.append(src), keep_dst.append(dst)))
    return "".join(keep_src) + "".join(drop), "".join(keep_dst)


KEY_FROM, KEY_TO = _key_table()


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase(c: ColumnOrName) -> Column:
    """Lower-case text."""
    return F.lower(_col(c))


def _without_marks(c: Column) -> Column:
    """Latin letters without the combining marks that follow them."""
    return F.regexp_replace(c, MARKED_LATIN, "$1")


def fold_ascii(c: ColumnOrName) -> Column:
    """Map each accented Latin letter to its plain letter; keep case and all else.

    One ``translate`` handles the one-to-one letters; a short chain of
    ``replace`` calls handles the few that become two letters (æ, œ, ß, ĳ).
    Folding twice equals folding once.
    """
    out = F.translate(_without_marks(_col(c)), FOLD_FROM, FOLD_TO)
    for letter, plain in EXPANDED_LETTERS:
        out = F.replace(out, F.lit(letter), F.lit(plain))
    return out


def trim_space(c: ColumnOrName) -> Column:
    """Remove every leading and trailing Unicode white space character."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def title_case(c: ColumnOrName) -> Column:
    """Upper-case the first letter of each word and lower-case the rest.

    A word starts at the beginning or after white space or a hyphen, so
    ``VICE-PRESIDENTE`` becomes ``Vice-Presidente``; apostrophes and digits do
    not start a word. Spark's ``initcap`` only starts words after a space, so a
    space is inserted after every separator and removed again afterwards; the
    round trip leaves the original spacing unchanged.
    Text whose only separators are spaces and hyphens, by far the most
    common case, takes a literal path without regular expressions.
    """
    col = _col(c)
    sep = WORD_SEPARATOR_CLASS
    spaced = F.regexp_replace(col, f"([{sep}])", "$1 ")
    general = F.regexp_replace(F.initcap(spaced), f"([{sep}]) ", "$1")
    hyphens = F.replace(F.initcap(F.replace(col, F.lit("-"), F.lit("- "))), F.lit("- "), F.lit("-"))
    other_ws = WHITESPACE_CHARS.replace(" ", "")
    plain = F.length(F.translate(col, other_ws, "")) == F.length(col)
    return F.when(plain, hyphens).otherwise(general)


def replace_chain(c: ColumnOrName, rules: Iterable[tuple[str, str]]) -> Column:
    """Apply ordered, global, case-sensitive literal replacements."""
    out = _col(c)
    for old, new in rules:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def replace_words(c: ColumnOrName, rules: Iterable[tuple[str, str]]) -> Column:
    """Replace whole words only; a word is delimited like in ``title_case``."""
    sep = WORD_SEPARATOR_CLASS
    out = _col(c)
    for old, new in rules:
        pattern = f"(?<![^{sep}]){_regex_literal(old)}(?![^{sep}])"
        out = F.when(out.contains(old), F.regexp_replace(out, pattern, _replacement_literal(new))) \
            .otherwise(out)
    return out


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in text)


def _replacement_literal(text: str) -> str:
    return text.replace("\\", "\\\\").replace("$", "\\$")


def extract_state_code(c: ColumnOrName) -> Column:
    """Text after the first ``ed:`` of a division ID, further ``ed:`` removed.

    Also matches inside ``fed:``. NULL when there is no ``ed:``; never an empty
    string for a missing match (``regexp_substr`` gives NULL, unlike
    ``regexp_extract``).
    """
    return F.replace(F.regexp_substr(_col(c), F.lit("ed:.*")), F.lit("ed:"), F.lit(""))


def composite_key(cols: Sequence[ColumnOrName], sep: str = "_") -> Column:
    """Join values into one text key, writing NULL as the two letters NA.

    Such keys can collide; grouping operators group on the columns themselves.
    """
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("NA")) for c in cols])


def split_values(c: ColumnOrName, sep: str) -> Column:
    """Split delimited text into an array of values (``sep`` is literal)."""
    return F.split(_col(c), _regex_literal(sep))


def if_else(cond: Column, yes: ColumnOrName, no: ColumnOrName) -> Column:
    """Conditional value where an unknown condition gives NULL, not ``no``."""
    return F.when(cond, _lit_or_col(yes)).when(~cond, _lit_or_col(no))


def _lit_or_col(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def match_key(c: ColumnOrName) -> Column:
    """Spelling-tolerant key for names and states.

    In order: lower-case, fold accents, delete every ``s`` and ``z``, ``ll`` to
    ``l`` and ``nn`` to ``n`` (left to right, without overlap), delete all
    Unicode white space. The steps are order-sensitive and the key is not
    idempotent, so it is applied exactly once to raw text.
    Folding and the deletion of ``s`` and ``z`` run as one ``translate``
    whose table sends letters that fold to ``s`` or ``z`` straight to
    deletion; white space is deleted by a second ``translate``.
    """
    out = _without_marks(F.lower(_col(c)))
    for letter, plain in EXPANDED_LETTERS:
        if letter == letter.lower():
            out = F.replace(out, F.lit(letter), F.lit(plain))
    out = F.translate(out, KEY_FROM, KEY_TO)
    out = F.replace(out, F.lit("ll"), F.lit("l"))
    out = F.replace(out, F.lit("nn"), F.lit("n"))
    return F.translate(out, WHITESPACE_CHARS, "")


# Particles that stay lower-case in a canonical state name.
STATE_PARTICLES = (("Do", "do"), ("De", "de"))

# Registry spelling of the federal district and the delivery's spelling.
STATE_RENAMES = (("Distrito Federal", "Federal District"),)


def canonical_state(c: ColumnOrName, side: str) -> Column:
    """The one state spelling the exact link compares.

    ``side='registry'``: title-case, lower the whole words Do and De, rename
    the federal district, trim. ``side='profile'``: fold accents; any value
    containing ``BRASIL`` becomes ``Brasil``.
    """
    if side == "registry":
        out = replace_words(title_case(c), STATE_PARTICLES)
        return trim_space(replace_chain(out, STATE_RENAMES))
    if side == "profile":
        folded = fold_ascii(c)
        return F.when(folded.contains("BRASIL"), F.lit("Brasil")).otherwise(folded)
    raise ValueError(f"unknown side {side!r}; expected 'registry' or 'profile'")


# Office replacements shared by the registry and requested batches, in order.
OFFICE_RULES = (("Estadual", "do estado"), ("Distrital", "do estado"),
                (" Federal", ""), ("Governador", "Governador do estado"))

# Office replacements for collected profiles, in order.
PROFILE_OFFICE_RULES = (("VICE-PRESIDENTE", "Vice-Presidente"), ("PRESIDENTE", "Presidente"))


def canonical_office(c: ColumnOrName, side: str) -> Column:
    """Map office labels to the delivery's office vocabulary.

    ``registry``: title-case, anything containing ``Vice`` becomes
    ``Vice-Presidente``, then the shared rules. ``batch``: title-case, then the
    shared rules. ``profile``: only the two presidential spellings.
    """
    if side == "registry":
        titled = title_case(c)
        vice = F.when(titled.contains("Vice"), F.lit("Vice-Presidente")).otherwise(titled)
        return replace_chain(vice, OFFICE_RULES)
    if side == "batch":
        return replace_chain(title_case(c), OFFICE_RULES)
    if side == "profile":
        return replace_chain(c, PROFILE_OFFICE_RULES)
    raise ValueError(f"unknown side {side!r}; expected 'registry', 'batch' or 'profile'")


def override_by_pattern(match_col: ColumnOrName, target_col: ColumnOrName,
                        rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """Overwrite a value where another column matches a regex; the last rule wins.

    Returns ``(new_value, overridden)``. Rules are ``(pattern, value)`` pairs
    supplied by the caller; patterns are unanchored Java regexes. A NULL match
    column matches nothing.
    """
    value, flag = _col(target_col), F.lit(False)
    if not rules:
        return value, flag
    chain, hit = None, None
    for pattern, replacement in reversed(rules):
        cond = F.coalesce(_col(match_col).rlike(pattern), F.lit(False))
        chain = F.when(cond, F.lit(replacement)) if chain is None else chain.when(cond, F.lit(replacement))
        hit = cond if hit is None else hit | cond
    return chain.otherwise(value), hit


def matches(c: ColumnOrName, pattern: str) -> Column:
    """Unanchored regex match where NULL is false, so negation keeps NULL rows."""
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))
