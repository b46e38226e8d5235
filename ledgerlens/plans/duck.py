"""SQL fragments for the DuckDB statements that state what an analysis returns.

They mirror :mod:`ledgerlens.functions` so each ``*_SQL`` constant reads like
the definition of its analysis.
"""


def valid_wei(x: str) -> str:
    """The trimmed text is an optional sign and 1 to 38 digits."""
    return f"coalesce(regexp_full_match(trim({x}), '[+-]?[0-9]{{1,38}}'), false)"


def wei(x: str) -> str:
    """Valid wei text as DECIMAL(38,0), else null."""
    return f"(CASE WHEN {valid_wei(x)} THEN TRY_CAST(trim({x}) AS DECIMAL(38,0)) END)"


def utc_day(ts: str) -> str:
    """UTC calendar date of Unix seconds."""
    return f"(DATE '1970-01-01' + CAST(floor({ts} / 86400) AS INTEGER))"


def utc_month(ts: str) -> str:
    """First day of the UTC month of Unix seconds."""
    return f"CAST(date_trunc('month', {utc_day(ts)}) AS DATE)"


def month_label(d: str) -> str:
    return f"strftime({d}, '%m/%Y')"


def fields(line: str = "line") -> str:
    """A raw export line split on commas after one trailing CR is removed."""
    return f"string_split(regexp_replace({line}, '\\r$', ''), ',')"
