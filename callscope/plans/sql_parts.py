"""Shared pieces of the DuckDB statements that state what the queries return.

They mirror the parsing rules of ``callscope.functions`` in plain SQL.
"""

# Decoded payload text.
TEXT = "decode(value)"

# Field 0 of the payload, trimmed of white space and carriage returns at both ends.
MEASURE = (
    "trim(split_part(decode(value), ';', 1), "
    "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
)

INT_FORM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)"
DOUBLE_FORM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def calls_of(t: str) -> str:
    """Lenient 32-bit integer of an already trimmed text ``t``."""
    return (
        f"CASE WHEN regexp_full_match({t}, '{INT_FORM}') THEN TRY_CAST("
        f"regexp_extract({t}, '^([+-]?)', 1) || '0' || regexp_extract({t}, '^[+-]?([0-9]*)', 1) "
        f"AS INTEGER) END"
    )


def charge_of(t: str) -> str:
    """Lenient double of an already trimmed text ``t``."""
    return (
        f"CASE WHEN regexp_full_match({t}, '{DOUBLE_FORM}') THEN TRY_CAST({t} AS DOUBLE) "
        f"WHEN lower({t}) IN ('nan', '+nan', '-nan') THEN 'NaN'::DOUBLE "
        f"WHEN lower({t}) IN ('inf', '+inf', 'infinity', '+infinity') THEN 'Infinity'::DOUBLE "
        f"WHEN lower({t}) IN ('-inf', '-infinity') THEN '-Infinity'::DOUBLE END"
    )


CALLS = calls_of(MEASURE)
CHARGE = charge_of(MEASURE)

# Remaining calls of a 1000 quota, NULL when the difference leaves the 32-bit range.
REMAINING = (
    f"CASE WHEN 1000 - CAST(({CALLS}) AS BIGINT) BETWEEN -2147483648 AND 2147483647 "
    f"THEN CAST(1000 - CAST(({CALLS}) AS BIGINT) AS INTEGER) END"
)

# Microseconds since the epoch, and the naive UTC time, of the record time.
TS = "timezone('UTC', msg_ts)"
