"""Generate small random tables that satisfy only the schema constraints.

Values are drawn from short lists to produce key collisions and conflicting rows. All data,
including the addresses and the malformed names and messages, is synthetic.
"""

import json
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from random import Random

from metaferry.functions.audit import EXCLUDED_METHODS, TRACKED_METHODS
from metaferry.sources import tables
from tests.support import (
    GROUP_MAPPINGS,
    GROUPS,
    TEMPLATE_MAPPINGS,
    TEMPLATES,
    append_parquet_file,
)

ORGANIZATION = "410000000001"
FOLDER = "520000000001"
PROJECT_NUMBER = 730000000001
OLD = "oldcatalog.api.example"
NEW = "newcatalog.api.example"

# The last two values sort differently by code point than by UTF-16 code unit.
PROJECTS = [
    "lake",
    "lake",
    "etl",
    "Etl",
    "ml",
    "bi ",
    "lost",
    "looped",
    "～",
    "\U0001f4e6",
]
LOCATIONS = ["us", "us", "US", "global", "eu é"]
IDS = ["a", "b", "a_us", "c\n", "～", "\U0001f4e6"]
DAYS = [date(2025, 3, day) for day in (20, 21, 24, 28, 30, 30, 30, 30)]
OUT_OF_RANGE_DAYS = [date(1980, 1, 1), date(2052, 3, 28)]
SYSTEMS = ["SOURCE", "SOURCE", "SOURCE", "TARGET", "TARGET", "target", ""]
FLAGS = [True, False, None]
ROLES = ["roles/groupOwner", "roles/viewer", "roles/viewer.x", "roles/owner", "", None]
ACCOUNTS = [
    f"serviceAccount:job@{project}.iam.example"
    for project in ("etl", "ml", "lake", "far")
]
PEOPLE = ["user:kim@corp.example", "user:KIM@CORP.example", "user:Kim@corp.example"]
MEMBERS = [
    *ACCOUNTS,
    *PEOPLE,
    "user:é@other.example",
    "group:all@corp.example.org",
    None,
    "",
]
RARE_MEMBERS = [
    "allUsers",
    "domain:corp.example",
    "deleted:user:x",
    "principal://pool/x",
    "plain",
]
MALFORMED_SUBJECTS = [
    "",
    "serviceAccount:a@b@etl.iam.example",
    "serviceAccount:a@etl.iam.example\n",
]
EDGE_CASE_JSON_VALUES = [
    None,
    7,
    -7,
    1.5,
    True,
    "",
    "7",
    "true",
    "2025-02-30",
    "2025-3-1",
    [],
    {},
    10**19,
]


def write_edge_case_tables(data_dir: Path, seed: int) -> None:
    generator = _TableGenerator(seed)
    for table, rows in generator.all_tables().items():
        midpoint = len(rows) // 2
        append_parquet_file(data_dir, table, rows[:midpoint])
        append_parquet_file(data_dir, table, rows[midpoint:])


class _TableGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice
        self.places = [
            (self.pick(PROJECTS), self.pick(LOCATIONS), self.pick(IDS))
            for _ in range(70)
        ]

    def all_tables(self) -> dict[tables.Table, list]:
        return {
            tables.SERVICE_RECORDS: self.many(self.service_record, 90),
            tables.HIERARCHY_NODES: self.nodes(),
            tables.SOURCE_CATALOG: self.with_copies(
                self.unique(self.live_resource, 260)
            ),
            tables.TARGET_CATALOG: self.unique(self.copy, 260),
            tables.PROJECT_SNAPSHOTS: self.many(self.project, 45),
            GROUPS: self.many(lambda: self.snapshot_row("entryGroups"), 260),
            TEMPLATES: self.many(lambda: self.snapshot_row("tagTemplates"), 260),
            GROUP_MAPPINGS: self.many(lambda: self.pair("entryGroups"), 50),
            TEMPLATE_MAPPINGS: self.many(lambda: self.pair("tagTemplates"), 50),
            tables.IAM_POLICIES: self.many(self.stored_policy, 250),
            tables.AUDIT_LOG: self.with_copies(
                self.unique(self.entry, 900, key_columns=2)
            ),
            tables.TASK_MESSAGES: self.with_copies(
                [self.message(n) for n in range(-9, 900)]
            ),
        }

    def sometimes(self, edge_cases, default, probability=0.12):
        return self.pick(edge_cases) if self.random.random() < probability else default

    def several(self, factory, max_count):
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def with_copies(self, rows):
        rows = rows + self.random.choices(rows, k=len(rows) // 4)
        self.random.shuffle(rows)
        return rows

    def many(self, factory, count):
        return self.with_copies([factory() for _ in range(count)])

    def unique(self, factory, count, key_columns=1):
        return list(
            {
                row[:key_columns]: row for row in (factory() for _ in range(count))
            }.values()
        )

    def name(self, collection, segments=None):
        project, location, resource_id = segments or self.pick(self.places)
        collection = self.sometimes(
            ["entryGroups", "aspectTypes", "entrygroups"], collection, 0.06
        )
        name = f"projects/{project}/locations/{location}/{collection}/{resource_id}"
        malformed_names = [
            f"{name}/",
            f"{name}/entries/e",
            f" {name}",
            name.replace(location, ""),
            "",
        ]
        return self.sometimes(malformed_names, name)

    def new_name(self, collection, segments=None):
        project, location, resource_id = segments or self.pick(self.places)
        resource_id = self.sometimes([f"{resource_id}_{location}"], resource_id, 0.25)
        if collection == "entryGroups":
            return self.name(collection, (project, location, resource_id))
        return self.name("aspectTypes", (project, "global", resource_id))

    def collection(self):
        return self.pick(["entryGroups", "tagTemplates"])

    def bindings(self):
        def generate_member():
            return self.sometimes(RARE_MEMBERS, self.pick(MEMBERS), 0.06)

        def generate_binding():
            members = self.sometimes([None], self.several(generate_member, 6))
            return self.sometimes([None], (self.pick(ROLES), members))

        return self.several(generate_binding, 4)

    def service_record(self):
        parent = f"//resources/projects/{self.pick(PROJECTS)}"
        path = f"projects/{self.pick([PROJECT_NUMBER, 7, '007'])}"
        return (
            self.sometimes([None, "projects/", f"{parent}/", "myprojects/etl"], parent),
            self.sometimes(
                [None, "7", f"{path}\n", "projects/٧", f"projects/{10**18}"], path
            ),
            self.pick([OLD, OLD, NEW, OLD.upper(), None]),
        )

    def nodes(self):
        base_nodes = [
            (ORGANIZATION, "organization", None),
            (FOLDER, "folder", ORGANIZATION),
            *((f"f{n}", "folder", f"f{n - 1}" if n else FOLDER) for n in range(6)),
            ("ring-b", "folder", "ring-c"),
            ("ring-c", "folder", "ring-b"),
            ("ring-a", "folder", "ring-c"),
            ("self", "folder", "self"),
            ("odd", "Folder", "nowhere"),
            ("under-odd", "project", "odd"),
        ]
        valid_parents = [FOLDER, "f2", "f5", ORGANIZATION]
        parents = {
            "lake": "f5",
            "ml": "lake",
            "lost": "nowhere",
            "looped": "ring-a",
            "bi ": None,
        }
        projects = sorted(set(PROJECTS) - {"Etl"})
        return base_nodes + [
            (name, "project", parents.get(name, self.pick(valid_parents)))
            for name in projects
        ]

    def live_resource(self):
        collection = self.collection()
        result_type = self.sometimes(
            [0, 1, 2, 3], 3 if collection == "entryGroups" else 2
        )
        policy = self.sometimes([None], self.bindings())
        return (
            self.name(collection),
            result_type,
            self.pick(FLAGS),
            self.pick(FLAGS),
            policy,
        )

    def copy(self):
        status = self.pick(["MIGRATED", "MIGRATED", "TRANSFERRED", "", None])
        return (
            self.new_name(self.collection()),
            status,
            self.sometimes([None], self.bindings()),
        )

    def project(self):
        def generate_ancestor():
            malformed = [
                None,
                (None, FOLDER),
                ("ORGANIZATION", None),
                ("folder", FOLDER),
            ]
            well_formed = [
                ("FOLDER", FOLDER),
                ("ORGANIZATION", ORGANIZATION),
                ("ORGANIZATION", FOLDER),
            ]
            return self.sometimes(malformed, self.pick(well_formed), 0.25)

        flags = self.pick([True, False]), self.pick([True, False])
        number = self.pick([PROJECT_NUMBER, 7, 8])
        day = self.sometimes(OUT_OF_RANGE_DAYS, self.pick(DAYS))
        return (
            self.pick(PROJECTS),
            number,
            *flags,
            self.several(generate_ancestor, 3),
            day,
        )

    def snapshot_row(self, collection):
        segments = self.pick(self.places)
        visibility = [self.pick(FLAGS)] if collection == "tagTemplates" else []
        column_values = self.sometimes(
            [self.pick(self.places), ("lake", "", "x/y")], segments
        )
        day = self.sometimes(OUT_OF_RANGE_DAYS, self.pick(DAYS))
        return (
            self.name(collection, segments),
            *column_values,
            self.pick(SYSTEMS),
            *visibility,
            day,
        )

    def pair(self, collection):
        segments = self.pick(self.places)
        target_name = self.new_name(collection, self.sometimes([None], segments))
        return self.name(collection, segments), target_name

    def stored_policy(self):
        name = self.pick([self.name, self.new_name])(self.collection())
        return name, self.pick(SYSTEMS), self.bindings()

    def moment(self):
        start = datetime(
            2025, 3, self.pick([10, 17, 21, 23, 24, 30, 31]), tzinfo=timezone.utc
        )
        return start + timedelta(
            microseconds=self.pick([0, -1, 1, 59_999_999, 3_600_000_000])
        )

    def entry(self):
        method = self.sometimes(EXCLUDED_METHODS, self.pick(TRACKED_METHODS))
        edge_case_methods = [
            None,
            f"oldcatalog.v2.Catalog.{method}",
            "ListTagTemplates",
            "GetEntry\n",
        ]
        subject = self.sometimes(
            MALFORMED_SUBJECTS, self.pick([*ACCOUNTS, None, None, None])
        )
        email = self.pick([*(user.removeprefix("user:") for user in PEOPLE), None])
        permissions = [("DATA_READ", True), ("ADMIN_READ", False), (None, None), None]
        write_permissions = [("DATA_WRITE", True), ("ADMIN_WRITE", None)]
        checks = self.several(
            lambda: self.sometimes(write_permissions, self.pick(permissions)), 3
        )
        payload = (
            self.sometimes([NEW, NEW, "other.api.example", None], OLD),
            self.sometimes(edge_case_methods, f"oldcatalog.v1.Catalog.{method}"),
            self.sometimes([None], self.name(self.collection())),
            self.sometimes([None], (subject, email)),
            self.sometimes([None], checks),
            self.pick(
                [
                    "cli/1.0 (x)",
                    "cli/1/2",
                    "cli",
                    " cli/1",
                    "/2",
                    "\U0001f4e6/3",
                    "",
                    None,
                ]
            ),
            self.pick([None, None, 0, 5, 9]),
        )
        key = f"id{self.random.randrange(300)}", self.moment()
        return (
            *key,
            self.moment(),
            self.pick(PROJECTS),
            self.sometimes([None], payload, 0.03),
        )

    def message(self, task_id):
        project, location, resource_id = self.pick(self.places[:25])
        resource = {
            "project_id": project,
            "location": location,
            "resource_name": resource_id,
        }
        resource_body = {
            "resource_type": self.pick(["EntryGroup", "TagTemplate"]),
            "resource": resource,
        }
        date_field = {"created_at": str(self.pick(DAYS[2:5]))}
        flags = (
            "source_api_enabled",
            "target_api_enabled",
            "is_transferred",
            "is_public",
        )
        flags = {flag: self.pick(FLAGS) for flag in flags}
        search = {
            "scope": project,
            "resource_type": self.pick(["entry_group", "tag_template"]),
        }
        system = {"system": self.pick(SYSTEMS)}
        bodies = {
            "projects": (
                {"project_id": project, "project_number": self.pick([5, "06"])}
                | flags
                | date_field
            ),
            "resources": search | flags | date_field | {"next_page_token": None},
            "policies": resource_body | date_field | {"resource": resource | system},
            "publish": resource,
            **dict.fromkeys(
                ["names", "transfer", "clean_up", "Transfer"], resource_body
            ),
        }
        task_type = self.pick(list(bodies))
        text = json.dumps(
            self.spoil(bodies[task_type]), ensure_ascii=self.pick([True, False])
        )
        edge_case_texts = [
            None,
            "",
            "null",
            text[:-1],
            f"[{text}]",
            f"{text} x",
            f"\n {text}\t",
        ]
        return task_id, task_type, self.moment(), self.sometimes(edge_case_texts, text)

    def spoil(self, value):
        if not isinstance(value, dict):
            return value
        sampled_keys = [key for key in value if self.random.random() > 0.02]
        return {
            key: self.sometimes(EDGE_CASE_JSON_VALUES, self.spoil(value[key]), 0.05)
            for key in sampled_keys
        }
