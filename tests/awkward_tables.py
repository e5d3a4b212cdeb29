"""Generate small input tables with valid keys and edge-case values in all other columns.

All values are synthetic, including the corrupted ones. They are sampled from small pools so that
join keys collide, and a third of the rows use a pool's first value to introduce skew.
"""

import random
from datetime import date, datetime, timedelta

from turfworks.forecast.games import SCORE_COLUMN, STATISTICS
from turfworks.hierarchy.roles import TOP_ROLE

NAN, INF = float("nan"), float("inf")

EDGE_CASE_STRINGS = [
    "",
    " ",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
    "é",
    "😀",
    "ｚ",
    "%_.",
]
USERS = [
    "U000000001",
    *(f"U{n}" for n in range(40)),
    "",
    "u1",
    " U1",
    "U,9",
    "Ü",
    "😀",
    "ｚ",
]
ZIPS = [
    "00417",
    *(f"1{n:04d}" for n in range(30)),
    "417",
    "00000",
    "ab1CD",
    "1%3",
    "1.0",
    "",
    "1",
]
TOWNS = ["D1", "D2", "D3", "0100", "0200", "d1", "D", "", " D1", "É", "😀", "ｚ"]
CODES = [
    "-CC01",
    "-CC02",
    "-CC7",
    "-CC07",
    "-CC100",
    "-CC03-x",
    "-Vacant",
    "-CCNO",
    "-cc03",
    "-",
    "",
]
INVALID_CODES = ["-CC1234567890", "-CC٣", "-CC1\n", "-CC"]
OBJECT_TYPES = [
    "Account Location;Lead",
    "Account Location;Lead",
    "account location",
    "Lead",
    "",
]
SELECTORS = [
    "ALL",
    "all",
    "6,9",
    " 1 , 2",
    "09",
    "3,3",
    "10",
    " 010 ",
    "7",
    "9",
    "1,2,3,4,5,6,7,8,9",
]
INVALID_SELECTORS = [
    "10,10",
    "1,10",
    "0",
    "",
    " ALL",
    "1,",
    "1\n",
    "-1",
    "٣",
    "1,99999999999999999999",
]
TIMESTAMPS = [
    datetime(2019, 8, 1, 12),
    datetime(2019, 3, 10, 2, 30),
    datetime(2019, 11, 3, 1, 30),
    datetime(2019, 8, 1, 4, 59, 59, 999999),
    datetime(2019, 8, 1, 4, 59, 59, 999998),
    datetime(2019, 8, 1, 5),
    datetime(2019, 8, 1, 21, 59, 59),
    datetime(2019, 8, 1, 22),
]


class _RandomDataGenerator(random.Random):
    def one(self, pool: list):
        return pool[0] if self.random() < 1 / 3 else self.choice(pool)

    def maybe(self, pool: list):
        return None if self.random() < 0.08 else self.one(pool)

    def ids(self, count: int) -> list[int]:
        """Return unique, non-contiguous 64-bit ids in random order, including negative values."""
        return [n * 3_000_000_019 for n in self.sample(range(-count, 3 * count), count)]

    def with_copies(self, records: list[dict]) -> list[dict]:
        return records + self.choices(records, k=len(records) // 5)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate records for all twelve tables, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    territories = _generate_territories(rng)
    location_ids = rng.ids(250)
    roles = [TOP_ROLE, *(f"Role – {n}" for n in range(70)), *EDGE_CASE_STRINGS]
    players = [f"Player {n}" for n in range(24)] + EDGE_CASE_STRINGS
    return {
        "territories": territories,
        "postal_mappings": _generate_mappings(
            rng, [t["territory_id"] for t in territories]
        ),
        "account_links": _generate_links(rng, location_ids),
        "request_rows": _generate_requests(
            rng, [t["territory_name"] for t in territories]
        ),
        "owner_queue": _generate_queue(rng, location_ids),
        "crm_users": _generate_users(rng, roles),
        "role_edges": _generate_role_edges(rng, roles),
        "field_mappings": _generate_field_mappings(rng),
        "migration_records": _generate_migration_records(rng),
        "game_logs": _generate_games(rng, players),
        "slate_salaries": _generate_salaries(rng, players),
        "event_titles": _generate_titles(rng),
    }


def _generate_territories(rng: _RandomDataGenerator) -> list[dict]:
    def generate_skill() -> dict | None:
        skill = {
            "skill_code": rng.maybe([9, *range(12), -1]),
            "owner_id": rng.maybe(USERS),
            "skill_objects": rng.maybe(OBJECT_TYPES),
            "skill_status": rng.maybe(["Active", "Inactive"]),
        }
        return rng.maybe([skill])

    return [
        {
            "territory_id": territory_id,
            "territory_name": rng.one(TOWNS) + rng.one(CODES + INVALID_CODES),
            "owner_id": rng.one(USERS),
            "object_type": rng.maybe(OBJECT_TYPES),
            "district": rng.maybe(["D1-North", "D1-South", "D2", "D3-x-y", "", "-x"]),
            "area_name": rng.maybe(EDGE_CASE_STRINGS),
            "business_unit": rng.maybe(["Security", "Fire", "security"]),
            "skills": rng.maybe([[generate_skill() for _ in range(rng.randrange(16))]]),
        }
        for territory_id in rng.ids(120)
    ]


def _generate_mappings(
    rng: _RandomDataGenerator, territory_ids: list[int]
) -> list[dict]:
    dangling_ids = [max(territory_ids) + 1, 5] * 3
    return [
        {
            "mapping_id": mapping_id,
            "postal_code": rng.maybe(ZIPS),
            "territory_id": rng.maybe(territory_ids + dangling_ids),
            "business_unit": rng.maybe(["Security", "Fire", "fire"]),
        }
        for mapping_id in rng.ids(120)
    ]


def _generate_links(rng: _RandomDataGenerator, location_ids: list[int]) -> list[dict]:
    def generate_postal_code() -> str | None:
        first, second = rng.one(ZIPS), rng.one(ZIPS)
        variants = [
            first,
            f"{first}-1234",
            f"{first} {second}",
            first.swapcase(),
            f"-{first}",
        ]
        return rng.maybe([*variants, rng.choice(EDGE_CASE_STRINGS)])

    def generate_site() -> dict | None:
        record = {
            "site_name": rng.maybe(
                ["Shop", "BRINDLEMART 4", "old quorvane", *EDGE_CASE_STRINGS]
            ),
            "postal_code": generate_postal_code(),
            "owner_id": rng.maybe(USERS),
            "vertical": rng.maybe(
                ["Retail", "Banking", "Education", "Government", "Federal", ""]
            ),
            "sub_vertical": rng.maybe(EDGE_CASE_STRINGS),
        }
        return rng.maybe([record])

    business_types = [
        "Commercial",
        "Small Commercial",
        "National Account",
        "commercial",
        "",
    ]
    national_numbers = [
        "N0000001",
        "N0000002",
        "n0000001",
        "N3",
        "N4",
        "N5",
        "",
        None,
        None,
        None,
    ]
    links = [
        {
            "link_id": link_id,
            "account_id": rng.maybe([f"A{n}" for n in range(200)] + EDGE_CASE_STRINGS),
            "billing_id": rng.maybe(list(range(150))),
            "location_id": rng.maybe(location_ids),
            "postal_code": generate_postal_code(),
            "business_type": rng.maybe(business_types),
            "national_number": rng.maybe(national_numbers),
            "site": generate_site(),
        }
        for link_id in rng.ids(600)
    ]
    return rng.with_copies(links)


def _generate_requests(
    rng: _RandomDataGenerator, territory_names: list[str]
) -> list[dict]:
    territory_names = [
        "D2-CC90",
        *territory_names,
        *["d1-CC91", "100", "Z9-CC01", "-CC55", "é-1", *EDGE_CASE_STRINGS] * 4,
    ]
    file_names = [
        "a.csv",
        "b c.csv",
        "é+ü%20.csv",
        "_hidden",
        "",
        "x/y=z:*?.csv",
        "A.csv",
    ]
    return [
        {
            "seq": seq,
            "file_name": rng.one(file_names),
            "dropped_at": rng.one(TIMESTAMPS),
            "territory": rng.maybe(territory_names + [None] * 40),
            "employee_add": rng.maybe([*USERS, "nobody"]),
            "skills_replace": rng.maybe(SELECTORS + INVALID_SELECTORS),
            "except_codes": rng.maybe([None, *SELECTORS, *INVALID_SELECTORS]),
            "legend_skill": rng.maybe([None, *EDGE_CASE_STRINGS]),
            "zip": rng.maybe([*ZIPS, " 417 ", "123456", "\t417", " "]),
            "town": rng.maybe(territory_names),
        }
        for seq in rng.ids(400)
    ]


def _generate_queue(rng: _RandomDataGenerator, location_ids: list[int]) -> list[dict]:
    file_names = [
        "assoc_loc 1.csv",
        "SFDC+é.csv",
        "reset.csv",
        "reset_SFDC",
        "Reset.csv",
        "sfdc",
        "",
    ]
    records = [
        {
            "seq": seq,
            "file_name": rng.one(file_names),
            "queued_at": rng.one(TIMESTAMPS),
            "location_id": rng.maybe(location_ids),
            "owner_id": rng.maybe(USERS + EDGE_CASE_STRINGS),
        }
        for seq in rng.ids(500)
    ]
    return rng.with_copies(records)


def _generate_users(rng: _RandomDataGenerator, roles: list[str]) -> list[dict]:
    account_ids = ["A7", *(f"A{n}" for n in range(220)), ""]
    return [
        {
            "user_id": user_id,
            "job_title": rng.maybe(["National Account Manager", "Rep"]),
            "role_name": rng.maybe([*roles[5:], *roles[:5], "unheard of"]),
            "manager_id": rng.maybe([*USERS, "nobody"]),
            "is_active": rng.random() < 0.5,
            "company": rng.maybe(["SafeGUARD", "Crm", "other", ""]),
            "team_accounts": rng.maybe(
                [[rng.maybe(account_ids) for _ in range(rng.randrange(9))]]
            ),
        }
        for user_id in USERS
    ]


def _generate_role_edges(rng: _RandomDataGenerator, roles: list[str]) -> list[dict]:
    random_edges = [(rng.maybe(roles), rng.maybe(roles)) for _ in range(30)]
    tree_edges = [
        (role, rng.choice(roles[max(n - 6, 0) : n]))
        for n, role in enumerate(roles[:60])
        if n
    ]
    cycle = [TOP_ROLE, "😀", "Role – 60", "Role – 61", "Role – 62", "ｚ", TOP_ROLE]
    cycle_descendant_edges = [("Role – 63", "Role – 61"), ("", "Role – 63")]
    disconnected_edges = [
        ("é", "é"),
        ("a,b", " "),
        (" ", "a,b"),
        ("Role – 64", "only a parent"),
    ]
    edges = [
        *random_edges,
        *tree_edges,
        *zip(cycle, cycle[1:], strict=False),
        *cycle_descendant_edges,
        *disconnected_edges,
    ]
    seqs = sorted(rng.ids(len(edges)))
    return [
        {"seq": seq, "child_role": child, "parent_role": parent}
        for seq, (child, parent) in zip(seqs, edges, strict=True)
    ]


_FIELDS = [
    "Status",
    "ActualCost",
    "BudgetedCost",
    "Name",
    "name",
    "Id",
    "a.b",
    "x y",
    "é/~",
]
_WORDS = ["a", "b", "c", "A", "", "1", "true"]


def _generate_field_mappings(rng: _RandomDataGenerator) -> list[dict]:
    def generate_picklist_rule() -> dict | None:
        return rng.maybe(
            [{"old_value": rng.maybe(_WORDS), "new_value": rng.maybe(_WORDS)}]
        )

    return [
        {
            "line_no": line_no,
            "source_field": rng.maybe([*_FIELDS, "Absent"]),
            "source_type": rng.maybe(["number", "text", "picklist"]),
            "decision": rng.maybe(["KEEP", "KEEP", "KEEP", "keep", "DROP"]),
            "target_object": rng.maybe(["Campaign", "Odd / Object", "Unknown"]),
            "target_field": rng.maybe([*_FIELDS, "Absent"]),
            "picklist": rng.maybe(
                [[generate_picklist_rule() for _ in range(rng.randrange(7))], None]
            ),
        }
        for line_no in rng.ids(70)
    ]


def _generate_migration_records(rng: _RandomDataGenerator) -> list[dict]:
    values = [f'"{word}"' for word in _WORDS] + [
        "1",
        "1.0",
        "-2.5",
        "0.125",
        "true",
        "false",
        "null",
    ]
    values += [
        '"1.00"',
        '"x\\n\\"y\\""',
        '"\\u00e9"',
        '"2019-01-31"',
        '"2019-02-30"',
        '"2019"',
    ]
    values += ['{"Alias":"al"}', '{"Alias":null}', "[1,[2,[3,[4,[5,[6]]]]]]", "[]"]

    def generate_payload() -> str | None:
        keys = [*_FIELDS, "attributes", "StartDate", "IsActive", "Owner"]
        members = [
            f'"{key}": {rng.one(values)}' for key in rng.sample(keys, rng.randrange(14))
        ]
        text = "{" + " ,".join(members) + "}"
        return rng.maybe(
            [text] * 20 + [text[:-1], text + "x", f"[{text}]", f" {text}\n", "", "7"]
        )

    record_ids = rng.ids(500)
    cutoff = datetime(2019, 6, 12)
    one_microsecond = timedelta(microseconds=1)
    return [
        {
            "record_id": record_id,
            "crm_side": "source" if n < 200 else rng.one(["target"] * 9 + ["Target"]),
            "object_name": rng.one(["Campaign", "Campaign", "Odd / Object", "Note"]),
            "legacy_id": rng.maybe(record_ids[:220]),
            "loaded_at": rng.maybe([cutoff + one_microsecond, cutoff, *TIMESTAMPS]),
            "payload": generate_payload(),
        }
        for n, record_id in enumerate(record_ids)
    ]


def _generate_games(rng: _RandomDataGenerator, players: list[str]) -> list[dict]:
    def generate_statistic() -> float | None:
        if rng.random() < 0.01:
            return rng.choice([None, NAN, INF, -INF])
        return rng.randrange(-4, 60) / 2

    return [
        {
            "seq": seq,
            "player_name": rng.maybe(players),
            "game_date": rng.maybe([date(2019, 1, 31), date(2016, 2, 29)]),
            **{name: generate_statistic() for name in (*STATISTICS, SCORE_COLUMN)},
            "blk": 0.0,
        }
        for seq in rng.ids(900)
    ]


def _generate_salaries(rng: _RandomDataGenerator, players: list[str]) -> list[dict]:
    positions = ["PG", "SG", "SF", "PF", "C"] * 8 + ["PG/SG", "pg", None]
    return [
        {
            "seq": seq,
            "slate_id": rng.one([2**40, *range(-2, 10)]),
            "nickname": rng.choice([*players, "Stranger", None]),
            "roster_position": rng.choice(positions),
            "salary": rng.maybe(
                [rng.randrange(3000, 12000)] * 20 + [6000, 0, -5, 2**31 - 1]
            ),
            "injury": rng.maybe([None] * 9 + ["O", "Q", "o"]),
        }
        for seq in rng.ids(800)
    ]


def _generate_titles(rng: _RandomDataGenerator) -> list[dict]:
    words = [
        "Max",
        "LOW",
        "pine",
        "Ab-Cd",
        "AbCd",
        "Ab's",
        "A",
        "x",
        "and",
        "w/",
        "+",
        "b2b",
        "&",
    ]
    words += [
        "Él",
        "ΟΔΟΣ",
        "İz",
        "東京",
        "😀",
        '"q"',
        "18+",
        ",",
        "(",
        ")",
        "a\\",
        "\ufeff",
        "ÿ",
    ]
    separators = [
        " ",
        "  ",
        "",
        "\t",
        "\n",
        "\r\n",
        "\r",
        "\u00a0",
        "\u2003",
        "\u0085",
        "\u200b",
    ]

    def generate_title() -> str:
        return "".join(
            rng.one(words) + rng.one(separators) for _ in range(rng.randrange(12))
        )

    def generate_artists() -> str:
        return rng.one([", ", ",", " ,, ", ",\t"]).join(
            rng.choices(words, k=rng.randrange(8))
        )

    return [
        {
            "title_id": n,
            "event_title": rng.maybe([generate_title()]),
            "artists": rng.maybe([generate_artists()]),
        }
        for n in rng.ids(300)
    ]
