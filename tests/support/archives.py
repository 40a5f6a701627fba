"""Small archives generated by the tests.

The edge-case archive is randomly generated from unusual values, and some of its documents are corrupted on purpose.
Its value pools are small so that ties and collisions are common. A third of its rows are skewed to one CVE and one
product, timestamps and cycle numbers are out of fetch order, and there are more repositories than fit in one bit mask.
"""

import json
import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flawmap.columns import PRODUCT_KEY_COLUMNS
from flawmap.functions.matches import VERSION_BOUND_FIELDS
from flawmap.sources.archive import SCHEMAS
from tests.support import records
from tests.support.records import DICTIONARY_URL, MODIFIED_URL, START, yearly_url

VERSIONS = [
    *[
        "",
        "0",
        "1",
        "1.0",
        "1.0.0",
        "01",
        "1.0rc1",
        "1.0.0RC1",
        "1.0a1",
        "1.0alpha1",
        "1.0a",
        "1.0b",
        "1.0-2",
    ],
    *[
        "1.0.2",
        "1.2",
        "1.9",
        "1.10",
        "2",
        "2.0dev",
        "2.0snapshot",
        "2.0p1",
        "2.5",
        "3",
        " 3 ",
        "3\\(1\\)",
        "v4",
    ],
    *["9" * 22, "1" + "0" * 22, "٣", "1K", "beta", "4", "5", "6.1", "7"],
]
PRODUCTS = [
    *[("acme", f"tool{number}") for number in range(12)],
    *[
        ("acme", "Tool1"),
        ("acme", "a\\:b"),
        ("acme", "a\\\\"),
        ("acme", ""),
        ("a\\:c", "me"),
        ("xen", "xen"),
    ],
    *[("linux", "xen"), ("café", "\U0001f600"), ("café", "～"), ("acme", 'q\\"&<')],
]
HOT_PRODUCT = ("linux", "linux_kernel")
CVE_URLS = [
    *[MODIFIED_URL] * 5,
    *map(yearly_url, (2001, 2002, 2024, 2024, 2025, 2026)),
    "https://feeds.example/other",
]
INVALID_DATES = [
    None,
    "unknown",
    "2025-02-30T10:00Z",
    "2024-12-01T24:00Z",
    "2024-12-01T10:00Z\n",
    "2024-12-1T10:00Z",
]


def write_archive(folder, **tables):
    """Write all archive tables to `folder` as Parquet. Omitted tables are written empty."""
    for table, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(tables.get(table, []), schema),
            f"{folder}/{table}.parquet",
        )
    return str(folder)


class _EdgeCaseGenerator(random.Random):
    def rarely(self, probability, alternatives, default):
        return self.choice(alternatives) if self.random() < probability else default

    def several(self, factory, max_count):
        return [factory() for _ in range(self.randint(0, max_count))]

    def product(self):
        return self.rarely(1 / 3, [HOT_PRODUCT], self.choice(PRODUCTS))

    def cve_id(self):
        return self.rarely(
            1 / 3,
            ["CVE-HOT"],
            self.rarely(0.02, ["", "cve-1"], f"CVE-{self.randrange(90)}"),
        )

    def moment(self):
        return START + timedelta(hours=11 * self.randrange(-10, 100))

    def published(self):
        return self.rarely(
            0.4,
            [START.replace(year=year, month=1) for year in (2021, 2023, 2024)],
            self.moment(),
        )

    def name(self, version, product=None):
        vendor, product = product or self.product()
        update = self.rarely(0.3, ["", "-", "rc1", "2", "٣x"], "*")
        part = self.choice("aaaaooh")
        target_sw = self.rarely(0.15, ["android", "-"], "*")
        valid = records.name(product, version, update, vendor, part, target_sw)
        return self.rarely(
            0.03,
            [None, "", valid + ":*", valid[:-2], valid + "\\", "x:y" + valid[7:]],
            valid,
        )

    def match(self):
        version = self.choice(
            ["*", "*", "*", "-", self.choice(VERSIONS), self.choice(VERSIONS)]
        )
        bound_probability = 0.4 if version in ("*", "-") else 0.004
        bounds = {
            bound: self.rarely(bound_probability, VERSIONS, None)
            for bound in VERSION_BOUND_FIELDS
        }
        vulnerable = self.rarely(0.005, [None], self.random() < 0.9)
        return self.rarely(
            0.004,
            [None],
            {"vulnerable": vulnerable, "cpe23_uri": self.name(version), **bounds},
        )

    def node(self, top=True):
        fields = {
            "node_operator": self.rarely(
                0.01, [None], self.choice(["OR", "OR", "OR", "OR", "AND", "AND", "or"])
            ),
            "negate": self.rarely(0.25, [True, False], None),
            "cpe_match": self.rarely(
                0.1, [None], self.several(self.match, 3) * self.rarely(0.1, [2], 1)
            ),
        }
        if top:
            fields["children"] = self.rarely(
                0.5, [None], self.several(lambda: self.node(top=False), 2)
            )
        return self.rarely(0.01, [None], fields)

    def item(self):
        return {
            "cve_id": self.rarely(0.02, [None], self.cve_id()),
            "assigner": self.choice(
                [None, "", "desk@one.example", "desk@one.example", "Desk@one.example"]
            ),
            "published_date": self.rarely(
                0.02, INVALID_DATES, records.format_feed_time(self.published())
            ),
            "last_modified_date": self.rarely(
                0.03, INVALID_DATES, records.format_feed_time(self.moment())
            ),
            "summary": self.choice(
                [
                    None,
                    "",
                    "?!",
                    f"A flaw in {self.product()[1]} before {self.choice(VERSIONS)}.",
                ]
            ),
            "severity": self.choice([None, "LOW", "HIGH", "high"]),
            "nodes": self.rarely(0.02, [None], self.several(self.node, 3)),
        }

    def dictionary_name(self):
        return self.name(
            self.choice(["*", "-", "1", "1.0", "2.5"]),
            self.choice([HOT_PRODUCT, *PRODUCTS]),
        )

    def entry(self, names):
        def make_target():
            nearby_name = names[
                (name_index + self.choice([0, 1, 1, 1, 2, -3])) % len(names)
            ]
            fields = {"cpe_name": self.rarely(0.1, [None, "elsewhere"], nearby_name)}
            return self.rarely(
                0.03,
                [None],
                {**fields, "child_elements": self.rarely(0.1, [[], ["note"]], None)},
            )

        def make_deprecation():
            targets = self.rarely(
                0.1, [None, [], [make_target(), make_target()]], [make_target()]
            )
            return self.rarely(0.03, [None], {"deprecated_by": targets})

        name_index = self.randrange(len(names))
        deprecations = self.rarely(
            0.7,
            [None, []],
            [make_deprecation() for _ in range(self.rarely(0.1, [2], 1))],
        )
        cpe23 = {"cpe_name": names[name_index], "deprecations": deprecations}
        return {
            "legacy_name": self.choice([None, "", " cpe:/a:x&y "]),
            "title": self.choice([None, "Tool <1>", "Acme Tool 2.5"]),
            "deprecated": self.rarely(
                0.3, ["true", "true", "True", "false", "1", ""], None
            ),
            "cpe23_items": self.rarely(
                0.1,
                [None, [], [None], [cpe23, {"cpe_name": self.dictionary_name()}]],
                [cpe23],
            ),
        }

    def slots(self, product):
        start = self.rarely(0.15, [None], self.choice(VERSIONS))
        end = self.rarely(0.15, [None], self.choice(VERSIONS))
        flags = [self.random() < 0.4, self.random() < 0.4]
        target_sw = self.rarely(0.2, ["android", "\t"], "*")
        return records.slots(
            product[1],
            start,
            self.rarely(0.3, [start], end),
            *flags,
            product[0],
            target_sw,
        )

    def stored_cve(self, cve_id):
        # Adjacent products tend to co-occur, which produces clusters and similar pairs.
        offset = self.randrange(0, len(PRODUCTS), 3)
        products = [
            product
            for product in PRODUCTS[offset : offset + 3] * 2
            if self.random() < 0.6
        ]
        products = self.rarely(0.3, [[HOT_PRODUCT] * 4], products)
        entries = self.rarely(0.15, [[]], [self.slots(product) for product in products])
        subminute_time = START + timedelta(microseconds=1)
        return {
            "cve_id": cve_id,
            "published": self.published(),
            "last_modified": self.rarely(
                0.1, [subminute_time], self.moment() - timedelta(hours=440)
            ),
            "matches_json": json.dumps(entries + entries[:1]) if entries else None,
            "cpe_pairs": sorted(
                {f"{vendor}:{product}" for vendor, product, *_ in entries}
            )
            or None,
        }

    def package(self, package_id):
        vendor, product = self.product()
        return {
            "package_id": package_id,
            "repo": self.rarely(1 / 3, ["main"], f"repo{self.randrange(140)}"),
            "package_name": self.choice(["", product, f"lib{product}-dev"]),
            "package_version": self.rarely(0.05, [None], self.choice(VERSIONS)),
            "cpe_vendor": self.rarely(
                0.1, [None, vendor.upper(), f" {vendor}", f"\t{vendor}"], vendor
            ),
            "cpe_product": self.rarely(0.05, [None, "a\\"], product),
            "listed_at": self.moment(),
        }

    def with_copies(self, rows):
        with_duplicates = [
            *rows,
            *self.choices(rows, k=len(rows) // 10),
            *rows[:1] * (len(rows) // 2),
        ]
        return self.sample(with_duplicates, len(with_duplicates))


def write_edge_case_archive(folder, seed=0):
    """Generate the edge-case archive and write it to `folder`."""
    gen = _EdgeCaseGenerator(seed)
    urls = [
        DICTIONARY_URL if number % 20 == 7 else gen.choice(CVE_URLS)
        for number in range(160)
    ]
    fetches = [
        {
            "fetch_id": number,
            "cycle_no": number // 4 + gen.randrange(3),
            "url": url,
            "fetched_at": gen.moment(),
        }
        for number, url in enumerate(urls)
    ]
    cve_fetches = [fetch for fetch in fetches if fetch["url"] != DICTIONARY_URL]
    dictionary_fetches = [fetch for fetch in fetches if fetch["url"] == DICTIONARY_URL]
    names = sorted((gen.dictionary_name() for _ in range(70)), key=str)

    def make_feed_file(file_id):
        fetch = gen.choice(cve_fetches)
        if fetch["cycle_no"] < 12:
            valid_items = [
                records.item(gen.cve_id(), gen.randrange(9), records.match())
                for _ in range(3)
            ]
            return {
                "file_id": file_id,
                **fetch,
                "body": records.make_feed_body(*valid_items),
            }
        items = gen.several(lambda: gen.rarely(0.02, [None], gen.item()), 9)
        body = records.make_feed_body(
            *items, indent=gen.choice([None, 1]), ensure_ascii=gen.random() < 0.5
        )
        malformed = [
            None,
            "",
            body[:-1],
            body[:-2],
            f"[{body}]",
            body + body,
            "{}",
            '{"CVE_Items": {}}',
            "<html/>",
        ]
        return {"file_id": file_id, **fetch, "body": gen.rarely(0.2, malformed, body)}

    def make_dictionary_file(file_id):
        body = records.make_dictionary_body(*gen.several(lambda: gen.entry(names), 20))
        truncated = body.removesuffix("</cpe-list>\n")
        return {
            "file_id": file_id,
            **dictionary_fetches[4 + file_id % 3],
            "body": truncated if file_id == 5 else body,
        }

    def make_pending_item(item_id):
        fetch_id = gen.randrange(200, 206)
        item = gen.item()
        newer = {
            "last_modified_date": records.format_feed_time(
                records.day(100 + gen.randrange(4))
            )
        }
        withdrawn = (
            {"nodes": []}
            if fetch_id % 2
            else {"nodes": [records.node(records.match(end_including="3"))]}
        )
        renamed = {"cve_id": f"CVE-NEW{gen.randrange(40)}"}
        for probability, overrides in ((0.7, newer), (0.8, withdrawn), (0.06, renamed)):
            item |= gen.rarely(probability, [overrides], {})
        return {"item_id": item_id, **records.make_fetch(fetch_id), **item}

    def make_attempt(fetch):
        status = gen.choice([200, 200, 304, 404, 503])
        return {
            **fetch,
            "http_status": status,
            "etag": gen.choice([None, "a", "W/a", "b"]),
        }

    def make_source(url):
        last_update = gen.choice(
            [
                None,
                START - timedelta(seconds=600),
                START - timedelta(seconds=9.5),
                gen.moment(),
            ]
        )
        fields = {
            "etag": gen.choice([None, "a"]),
            "total_updates": gen.choice([0, 2**40]),
            "source_type": "cpe_dict",
        }
        return {"url": url, "last_update": last_update, **fields}

    return write_archive(
        folder,
        fetch_log=gen.with_copies([make_attempt(fetch) for fetch in fetches]),
        cve_items=gen.with_copies(
            [
                {"item_id": n, **gen.choice(cve_fetches), **gen.item()}
                for n in range(600)
            ]
        ),
        cve_feed_files=gen.with_copies(
            [make_feed_file(file_id) for file_id in range(70)]
        ),
        cpe_dict_items=gen.with_copies(
            [
                {
                    "entry_id": n,
                    **gen.choice(dictionary_fetches[:3]),
                    **gen.entry(names),
                }
                for n in range(500)
            ]
        ),
        cpe_dict_files=gen.with_copies(
            [make_dictionary_file(file_id) for file_id in range(9)]
        ),
        stored_cves=[
            gen.stored_cve(f"CVE-{number}") for number in ["HOT", *range(20, 120)]
        ],
        stored_dictionary=[
            dict(zip(PRODUCT_KEY_COLUMNS, records.slots(product, vendor=vendor)))
            for vendor, product in PRODUCTS[5:18]
        ],
        stored_sources=[
            *map(
                make_source,
                [
                    MODIFIED_URL,
                    DICTIONARY_URL,
                    yearly_url(2010),
                    yearly_url(2024),
                    "old",
                ],
            )
        ],
        package_versions=gen.with_copies(
            [gen.package(package_id) for package_id in range(700)]
        ),
        pending_cve_items=gen.with_copies(
            [make_pending_item(item_id) for item_id in range(600, 900)]
        ),
    )
