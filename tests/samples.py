"""Small sample exports for the tests. All people, addresses, payments and malformed text are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

from trustlake.exports import SCHEMAS

FILLER_EMAIL = "desk@office.example"
FILLER_DOB = "1900-01-01"

_FIRST_NAMES = [
    "Marta",
    "Robert",
    "Bob",
    "Ilse",
    "Kenji",
    "Priya",
    "Tomas",
    "Aoife",
    "Lionel",
    "Zoë",
    "Anne-Marie",
    "Wei",
]
_LAST_NAMES = [
    "Smith",
    "Smyth",
    "King",
    "Nguyen",
    "O'Dea",
    "Varga",
    "Muñoz",
    "Ashcraft",
    "Pfister",
    "Li",
    "van der Berg",
]
_EDGE_CASE_NAMES = [
    None,
    "",
    "   ",
    "李 明",
    "Øyvind\tÅs",
    "x",
    "please ring back after five about the blue form " * 2,
]
_EDGE_CASE_DATES = [
    None,
    "",
    " 1990-01-05",
    "1990-1-5",
    "31/02/1990",
    "1990/01/05",
    "19900105",
    "2090-01-01",
    "soon",
]
_EDGE_CASE_AMOUNTS = [
    None,
    "",
    "0",
    "-5.00",
    "abc",
    "NaN",
    "$5.00",
    "1,200.00",
    "1e3",
    "0.005",
    " 7.5 ",
    "99999999999",
]
_ARROW_TYPES = {
    "string": pa.string(),
    "long": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def write_exports(output_dir: Path, **tables: list[tuple]) -> str:
    """Write each export table as Parquet and return the directory path. Tables not provided are written empty."""
    for name, schema in SCHEMAS.items():
        fields = [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, schema.split(","))
        ]
        rows = [
            dict(zip(dict(fields), row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(fields)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


class Person(NamedTuple):
    number: int
    given: str | None
    family: str | None
    dob: str | None
    email: str | None
    state: str | None


class _DirtyDataGenerator(random.Random):
    def sometimes(self, value, replacements: list, probability: float = 0.15):
        return self.choice(replacements) if self.random() < probability else value

    def untidy(self, text: str | None) -> str | None:
        return text and self.choice([text, text, text.lower(), f" {text.upper()} "])

    def mistyped(self, text: str) -> str:
        pos = self.randrange(len(text) + 1)
        return self.choice(
            [text, text[:pos] + text[pos + 1 :], text[:pos] + "e" + text[pos:]]
        )

    def instant(self) -> datetime:
        return at("2024-01-01 23:30") + timedelta(weeks=4 * self.randrange(26))

    def person(self, person_id: int) -> Person:
        dob = date(1950, 1, 1) + timedelta(self.randrange(20_000))
        name = self.choice(_FIRST_NAMES), self.choice(_LAST_NAMES)
        return Person(
            person_id,
            *name,
            dob.isoformat(),
            f"p{person_id}@post.example",
            self.choice(["NSW", "VIC", "TAS"]),
        )


def generate_dirty_tables() -> dict[str, list[tuple]]:
    """Generate all tables with duplicates, nulls, invalid values and skew on one email, birth date and customer ID."""
    rng = _DirtyDataGenerator(7)
    people = [rng.person(person_id) for person_id in range(70)]
    people[:10] = [people[0]._replace(number=person_id) for person_id in range(10)]
    people[10:] = [
        person._replace(
            email=rng.sometimes(
                person.email,
                [FILLER_EMAIL, FILLER_EMAIL, FILLER_EMAIL, None, "n/a"],
                0.5,
            ),
            dob=rng.sometimes(
                rng.sometimes(person.dob, _EDGE_CASE_DATES), [FILLER_DOB], 0.33
            ),
        )
        for person in people[10:]
    ]
    people += [
        Person(70 + n, name, None, FILLER_DOB, FILLER_EMAIL, None)
        for n, name in enumerate(_EDGE_CASE_NAMES)
    ]
    pairs = [(f"C{n}", f"CT{n + offset}") for n in range(80) for offset in (0, 1)]
    verdicts = ["merge", "separate", "separate", "unsure", "?", None]
    terms = [
        "",
        None,
        " ",
        "%",
        "_",
        ".*",
        "o'",
        "SMITH",
        "smith",
        "p1",
        "@post.example",
        "ñ",
        "李",
        _EDGE_CASE_NAMES[-1],
    ]
    terms += [
        rng.mistyped(f"{person.family} {person.given}") for person in people[5:35]
    ]
    return {
        "crm_customers": _generate_customers(rng, people),
        "crm_transactions": _generate_transactions(rng),
        "case_contacts": _generate_contacts(rng, people),
        "portal_members": _members(rng, people),
        "person_details": _generate_details(rng),
        "nicknames": [
            ("bob", "Robert"),
            (" BOB ", "robert"),
            ("Tom", "Tomas"),
            ("Bob", None),
            ("two words", "Wei"),
        ],
        "labelled_pairs": [
            (
                label_id,
                rng.untidy(crm_id),
                case_id,
                rng.sometimes(crm_id[1:] == case_id[2:], [None, False]),
                rng.instant(),
            )
            for label_id, (crm_id, case_id) in enumerate(rng.choices(pairs, k=150))
        ],
        "review_decisions": [
            (
                decision_id,
                crm_id,
                rng.untidy(case_id),
                rng.untidy(rng.choice(verdicts)),
                rng.instant(),
            )
            for decision_id, (crm_id, case_id) in enumerate(rng.choices(pairs, k=70))
        ],
        "search_requests": [
            (request_id, term, rng.instant()) for request_id, term in enumerate(terms)
        ],
        "landing_lines": [
            (file_name, 5 + 2 * i, line, at(f"2026-01-0{day} 23:00"))
            for day, (file_name, lines) in enumerate(LANDED_FILES.items(), start=1)
            for i, line in enumerate(lines)
        ],
    }


def _generate_customers(rng: _DirtyDataGenerator, people: list[Person]) -> list[tuple]:
    rows = [
        (key, *[None] * 6, "customers_0.csv", rng.instant())
        for key in (None, " ", "C900")
    ]
    rows.append(
        (
            "C901",
            "Robert",
            "Li",
            "1961-05-05",
            None,
            None,
            None,
            "customers_0.csv",
            at("2024-01-01"),
        )
    )
    for person in people + rng.choices(people, k=40):
        key, loaded_at = rng.untidy(f"C{person.number}"), rng.instant()
        edge_case_timestamps = [
            None,
            "junk",
            "2024-03-01",
            "2024-03-01T10:00:00",
            " 2024-03-01 10:00:00+10:00 ",
            "2024-02-30",
        ]
        created_at = rng.sometimes(
            f"{rng.instant():%Y-%m-%d %H:%M:%S}", edge_case_timestamps, 0.4
        )
        name = rng.untidy(person.given), rng.untidy(person.family)
        state = rng.untidy(rng.sometimes(person.state, ["QLD", "", None]))
        rows.append(
            (
                key,
                *name,
                person.dob,
                rng.untidy(person.email),
                state,
                created_at,
                f"c_{loaded_at:%F}.csv",
                loaded_at,
            )
        )
    return rows + rows[::9]


def _generate_transactions(rng: _DirtyDataGenerator) -> list[tuple]:
    rows = []
    for _ in range(500):
        loaded_at = rng.instant()
        key = rng.sometimes(
            rng.untidy(f"T{rng.randrange(420)}"), [None, "", "T0", "T0"]
        )
        customer_id = rng.sometimes(
            rng.untidy(f"C{rng.randrange(85)}"), ["C11"] * 9 + [None], 0.36
        )
        txn_date = rng.sometimes(
            f"{loaded_at:{rng.choice(['%Y-%m-%d', '%d/%m/%Y'])}}", _EDGE_CASE_DATES
        )
        amount = rng.sometimes(f"{rng.randrange(1, 40) * 2.5:.2f}", _EDGE_CASE_AMOUNTS)
        currency = rng.untidy(rng.sometimes("AUD", ["NZD", None]))
        channel = rng.untidy(
            rng.choice(["online", "online", "branch", "mobile", "kiosk", None])
        )
        rows.append(
            (
                key,
                customer_id,
                txn_date,
                amount,
                currency,
                channel,
                f"t_{loaded_at:%F}.csv",
                loaded_at,
            )
        )
    return rows + rows[::15]


def _generate_contacts(rng: _DirtyDataGenerator, people: list[Person]) -> list[tuple]:
    # The first contact's ID collides with that of an unrelated customer.
    rows = [
        (key, "Una Solo", None, None, None, None, "contacts_0.csv", rng.instant())
        for key in ("C12", None)
    ]
    rows.append(
        (
            "CT901",
            "Bob Li",
            "1961-05-05",
            None,
            None,
            None,
            "contacts_0.csv",
            at("2024-01-01"),
        )
    )
    for person in people + rng.choices(people, k=25):
        name = person.given
        if person.family:
            given_name = (
                "Bob"
                if person.given == "Robert"
                else person.given.replace("ë", "e\u0308")
            )
            name = rng.mistyped(
                rng.choice(
                    [f"{given_name} {person.family}", f"{person.family}, {given_name}"]
                )
            )
            name = rng.sometimes(
                name, ["Quentin Jabberwock", "Hux", "Dr Yusuf\u00a0Farouk"], 0.1
            )
        email = rng.untidy(rng.sometimes(person.email, [None], 0.35))
        suburb = rng.choice(["st kilda", "ST KILDA ", 'the "old", \\ mill\nlane', None])
        loaded_at = rng.instant()
        key = rng.untidy(f"CT{person.number}")
        rows.append(
            (
                key,
                name,
                person.dob,
                email,
                suburb,
                person.state,
                f"p_{loaded_at:%F}.csv",
                loaded_at,
            )
        )
    return rows + rows[::9]


def _members(rng: _DirtyDataGenerator, people: list[Person]) -> list[tuple]:
    # Transitive match chain: each member matches the next either on email only, or on birth date and name only.
    chain = [
        (
            "Link Chain",
            f"0{1 + n // 2}/03/1981",
            f"chain{(n + 1) // 2}@post.example",
            None,
        )
        for n in range(6)
    ]
    cross_source = [
        (f"{p.family}, {p.given}", p.dob, rng.untidy(p.email), rng.untidy(p.state))
        for p in people[:70:3]
    ]
    invalid_names = [(None, None, None, None), ("🙂", FILLER_DOB, "n/a", "")]
    return [
        (f"M{n}", *values, rng.instant())
        for n, values in enumerate(chain + cross_source + invalid_names)
    ]


def _generate_details(rng: _DirtyDataGenerator) -> list[tuple]:
    rows = []
    for detail_id in range(220):
        (source, prefix), person_id = rng.choice(
            [("CRM", "C"), ("CASE", "CT"), ("PORTAL", "M")]
        ), rng.randrange(50)
        phone = f"{rng.choice(['0', '+61 '])}491 570 1{person_id:02}"
        phone = rng.sometimes(
            phone, [None, "0000000000", "ask", "0491 570 006", "0491 570 006"], 0.5
        )
        address = rng.untidy(
            rng.sometimes(f"{person_id // 2} Example St.", [None, "No fixed address"])
        )
        record_key = rng.sometimes(rng.untidy(source), [None], 0.05), rng.untidy(
            f"{prefix}{person_id}"
        )
        rows.append((detail_id, *record_key, phone, address, rng.instant()))
    return rows


LANDED_FILES = {
    "transactions_a.csv": [
        "txn_id,customer_id,txn_date,amount,currency,channel",
        "T9001,C11,2026-01-01,10.00,AUD,online",
        "",
        't1,c84,"02/01/2026", 20.5 ,AUD,',
        'T9002,C11,2026-01-01,"1,200.00",AUD,"say ""hi"""',
        'T9003,C11,"2026-01-01',
        'T9004,"C11"x,2026-01-01,1,AUD,online',
        "T9005,C11",
        "T9006,C11,2026-01-01,1,AUD,online,more",
    ],
    "transactions_b + c.csv": [
        '\ufeff"AMOUNT", Txn_Id ,note,txn_date,customer_id,amount',
        '5,T2,a "b" \\,2026-01-02,C83,6',
        ",,,,,",
    ],
    "customers_a.csv": ["customer_id,first_name", "C84,Late", "C83,Later", "C83,Later"],
    "customers_broken.csv": ['"customer_id,first_name', "C82,Never"],
    "contacts_only_header.csv": [
        "contact_id,full_name,date_of_birth,email,suburb,state"
    ],
    "invoices_a.csv": ["invoice_id", '"1'],
}


def generate_labelled_tables() -> dict[str, list[tuple]]:
    """Generate enough customers, contacts and labelled pairs for training.

    Negative pairs are different people who share either a full name, or a family name, birth date and state (twins).
    """
    rng = _DirtyDataGenerator(11)
    tables = {
        "crm_customers": [],
        "case_contacts": [],
        "labelled_pairs": [],
        "review_decisions": [],
    }
    for n in range(700):
        customer = rng.person(n)
        is_match = rng.random() < 0.5
        other_person = rng.person(1000 + n)
        same_name_person = other_person._replace(
            given=customer.given, family=customer.family
        )
        twin = other_person._replace(
            family=customer.family, dob=customer.dob, state=customer.state
        )
        contact = customer if is_match else rng.choice([same_name_person, twin])
        name = rng.sometimes(
            rng.mistyped(f"{contact.given} {contact.family}"), _EDGE_CASE_NAMES, 0.03
        )
        values = rng.sometimes(contact.dob, [None]), rng.sometimes(
            contact.email, [None], 0.4
        )
        pair = (f"C{n}", f"CT{n}")
        lineage = ("export.csv", at("2024-01-01"))
        tables["crm_customers"].append((pair[0], *customer[1:], None, *lineage))
        tables["case_contacts"].append(
            (pair[1], name, *values, None, contact.state, *lineage)
        )
        if n < 600:
            tables["labelled_pairs"].append(
                (n, *pair, is_match, at(rng.choice(["2025-03-01", "2025-11-01"])))
            )
        else:
            verdict = rng.sometimes("merge" if is_match else "separate", ["unsure"])
            tables["review_decisions"].append((n, *pair, verdict, at("2025-06-01")))
    return tables
