"""Text clean-up: accents, case, spacing and recoding of free-text flags."""


from pyspark.sql import Column
from pyspark.sql import functions as F

#: Gender spellings of the trusted-zone convention (after trim and upper case).
SEX_CODES = {
    "F": "F",
    "FEM": "F",
    "FEMININO": "F",
    "M": "M",
    "MASC": "M",
    "MASCULINO": "M",
}

#: The Yes/No flag of the appointment export as 1/0 (whole cell, case-sensitive).
YES_NO = {"Yes": 1, "No": 0}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _nfkd_ascii_udf():
    # Built on first use so that executors unpickle a plain function and need
    # not import this package.
    import pandas as pd
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("string")
    def nfkd_ascii(s: pd.Series) -> pd.Series:
        import unicodedata

        def fold(v):
            if v is None:
                return None
            return unicodedata.normalize("NFKD", v).encode("ascii", "ignore").decode("ascii")

        return s.map(fold, na_action="ignore")

    return nfkd_ascii


_UDF = None

#: Latin-1 letters with diacritics and the ASCII letter NFKD leaves of each, position by position
#: (also the ordinal indicators ª and º, which NFKD turns into a and o).
LATIN1_ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝàáâãäåçèéêëìíîïñòóôõöùúûüýÿªº"
LATIN1_BASE = "AAAAAACEEEEIIIINOOOOOUUUUYaaaaaaceeeeiiiinooooouuuuyyao"


def strip_accents(c: Column | str, exact: bool = True) -> Column:
    """Unicode NFKD, then every non-ASCII character deleted; NULL stays NULL.

    ``Ação`` -> ``Acao``, ``ﬁm`` -> ``fim``, ``º`` -> ``o``; ``ß`` and ``ø``
    vanish. Text that is already ASCII skips the Python worker: the vectorised
    UDF only sees values containing some non-ASCII character.

    With ``exact=False`` the work stays in the JVM: Latin-1 letters are mapped
    to their base letter with ``translate`` and any other non-ASCII character
    is deleted. That equals NFKD for Latin-1 text but drops letters such as
    ``š`` or ligatures such as ``ﬁ`` instead of decomposing them.
    """
    c = _col(c)
    if not exact:
        return F.regexp_replace(F.translate(c, LATIN1_ACCENTED, LATIN1_BASE), r"[^\x00-\x7F]", "")
    global _UDF
    if _UDF is None:
        _UDF = _nfkd_ascii_udf()
    return F.when(c.rlike(r"[^\x00-\x7F]"), _UDF(c)).otherwise(c)


def upper_text(c: Column | str) -> Column:
    """Upper case (``ß`` becomes ``SS``)."""
    return F.upper(_col(c))


def collapse_spaces(c: Column | str) -> Column:
    """Every run of white space becomes one space; leading and trailing spaces removed."""
    return F.trim(F.regexp_replace(_col(c), r"\s+", " "))


def normalize_name(c: Column | str) -> Column:
    """Accents stripped, upper case, single spaces, trimmed: the key for spelling variants."""
    return collapse_spaces(F.upper(strip_accents(c)))


def strip_then_upper(c: Column | str) -> Column:
    """Medical order: accents stripped first, then upper case (``Straße nº`` -> ``STRAE NO``)."""
    return F.upper(strip_accents(c))


def upper_then_strip(c: Column | str) -> Column:
    """Salon order: upper case first, then accents stripped (``Straße nº`` -> ``STRASSE No``)."""
    return strip_accents(F.upper(_col(c)))


def recode(c: Column | str, mapping: dict, value_type: str = "string") -> Column:
    """Whole-cell recode through a literal map; values not in the map give NULL."""
    c = _col(c)
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), c).cast(value_type)


def to_binary(c: Column | str, mapping: dict = YES_NO) -> Column:
    """``Yes`` -> 1, ``No`` -> 0; anything else, NULL included, gives NULL."""
    return recode(c, mapping, "int")


def standardize_sex(c: Column | str, mapping: dict = SEX_CODES) -> Column:
    """Free-text gender to ``M``/``F`` after trim and upper case; the rest gives NULL."""
    return recode(F.upper(F.trim(_col(c))), mapping, "string")


def trim_upper(c: Column | str) -> Column:
    """Trim and upper-case, the matching key for codes typed by hand."""
    return F.upper(F.trim(_col(c)))


def blank_to_null(c: Column | str) -> Column:
    """NULL for NULL or all-space text, the value otherwise."""
    c = _col(c)
    return F.when(F.trim(c) != "", c)
