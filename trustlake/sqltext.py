"""SQL fragment builders for the ``sql`` modules.

Those modules hold a DuckDB reference implementation of each query, written for clarity rather than scale. They read
the raw exports through views of the same name, and the tests compare the Spark jobs against their results.
"""


def with_ctes(query: str, **ctes: str) -> str:
    """Wrap the query in a ``WITH`` clause that defines ``ctes`` as materialized CTEs."""
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED ({sql})" for name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM ({query})"


def union(*queries: str) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def as_of_day(day: str, query: str) -> str:
    """Restrict the query's source tables to records that arrived before the start of ``day`` (UTC)."""
    time_columns = {"portal_members": "joined_at"} | dict.fromkeys(
        ["crm_customers", "crm_transactions", "case_contacts"], "ingested_at"
    )
    ctes = {
        name: f"SELECT * FROM {name} WHERE {to_utc(col)} < '{day}'"
        for name, col in time_columns.items()
        if name in query
    }
    return with_ctes(query, **ctes)


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def trim_to_null(text: str) -> str:
    return f"nullif(trim({text}, ' '), '')"


def upper(text: str) -> str:
    return f"upper({trim_to_null(text)})"


def lower(text: str) -> str:
    return f"lower({trim_to_null(text)})"


def initcap(text: str) -> str:
    return f"array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split({text}, ' ')], ' ')"


def is_email(text: str) -> str:
    return rf"coalesce(regexp_full_match({text}, '[^@]+@[^@]+\.[^@]+'), false)"


def parse_date_strict(text: str, *formats: str) -> str:
    """Build SQL that parses a date with the first format that round-trips to the exact input."""
    attempts = [
        (f"try_strptime({text}, '{fmt}')", fmt)
        for fmt in formats or ("%Y-%m-%d", "%d/%m/%Y")
    ]
    cases = [
        f"WHEN strftime({date}, '{fmt}') = {text} AND year({date}) > 0 THEN {date}::DATE"
        for date, fmt in attempts
    ]
    return f"CASE {' '.join(cases)} END"


def normalize_name(text: str) -> str:
    return f"upper(trim(regexp_replace(regexp_replace({text}, '[^A-Za-z ]', '', 'g'), ' +', ' ', 'g')))"


def token_sorted_name(text: str) -> str:
    return f"array_to_string(list_sort(string_split({normalize_name(text)}, ' ')), ' ')"


def phonetic_codes(name: str) -> str:
    # Map letters to Soundex digits. Vowels become 0, which separates repeated digits; H and W don't separate them.
    letters = "BFPVCGJKQSXZDTLMNRAEIOUYHW"
    soundex_digits = "11112222222233455600000000"
    digits = f"translate(word[1] || translate(word[2:], 'HW', ''), '{letters}', '{soundex_digits}')"
    for digit in "123456":
        digits = f"regexp_replace({digits}, '{digit}+', '{digit}', 'g')"
    code = f"rpad(word[1] || replace({digits}[2:], '0', ''), 4, '0')"
    return f"list_distinct([{code} FOR word IN string_split(coalesce({name}, ''), ' ') IF word != ''])"


def levenshtein_similarity(left: str, right: str) -> str:
    max_length = f"nullif(greatest(length({left}), length({right})), 0)"
    return f"(((2000 * ({max_length} - levenshtein({left}, {right})) + {max_length}) // (2 * {max_length})) / 1000)"


def safe_divide(dividend: str, divisor: str) -> str:
    return f"({dividend})::DOUBLE / nullif({divisor}, 0)"


def to_money(amount: str) -> str:
    return f"coalesce({amount}, 0)::DECIMAL(22, 2)"


SPEND_TOTALS = f"sum(txn_count)::BIGINT AS txn_count, {to_money('sum(total_spend)')} AS total_spend"
