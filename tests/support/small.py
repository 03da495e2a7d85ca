"""A synthetic catalogue small enough to derive its expected documents by hand."""

from pathlib import Path

from linkloom.model import SOURCE_TABLES

RECORDS = {
    "resource": [
        "r1|Alpha|45000",
        "r2|Delta's|2020-05-01",
        "r3|Gamma|60",
        "r4|Eps|00060",
    ],
    "workflow": ["w1|adopted|d1", "w2|draft|"],
    "resource_workflow": ["r1|w1", "r1|w2", "r2|w9"],
    "rights": ["l1|CC-BY|t1"],
    "resource_rights": ["r1|l1|ok|2024", "r2|l1||"],
    "relation": [
        "x1|rt1|cites|T|s1|d1",
        "x2|rt1|citedBy|T|s2|d2",
        "x3|rt2|uses|U|s3|d3",
    ],
    "resource_relation": ["r1|rt1|p1", "r2|rt2|p2"],
    "subject_resource": ["r1|b", "r1|a", "r1|a", "r2|"],
    "individual": ["i1|Ann|NL", "i2|Bob|DE", "i3|Cy|"],
    "individual_resource": ["r1|i1", "r1|i2", "r2|i3", "r2|i3", "r3|i9"],
    "institutions": ["n1|Uni A|", "n2|Lab B|Uni A"],
    "individual_institution": ["i1|n2", "i1|n1", "i2|n1"],
    "individual_member": ["i1|M2", "i1|M1", "i1|M1"],
    "individual_groupall": ["i1|M1", "i2|G1"],
    "individual_group": ["i1|Chair Z"],
    "institution_country": ["n1|NL", "n1|BE"],
    "institution_organisationtype": ["n1|o1"],
    "orgtype": ["o1|Academia"],
    "institution_institutionrole": ["n2|q1"],
    "institution_roles": ["q1|Funder"],
    "pathway": ["p1|Path|d|src"],
    "resource_pathway": ["r1|p1"],
    "workinggroup": ["g1|WG1|d|dom|u1"],
    "interestgroup": ["g2|IG1|d|dom|u2"],
    "group_resource": ["r1|g1", "r1|g2", "r2|g2", "r3|g9"],
}
_HEADERS = {table: "|".join(columns) for table, columns in SOURCE_TABLES.items()} | {
    "resource": "UUID-RDA|Title|DC Date"
}


def write_small_folder(folder: Path, **overrides: list[str] | None) -> str:
    """Write the catalogue as PSV files. ``overrides`` replaces a table's records; None omits the table."""
    folder.mkdir()
    for table, records in (RECORDS | overrides).items():
        if records is not None:
            (folder / f"{table}.psv").write_text(
                "\n".join([_HEADERS[table], *records, ""]), encoding="utf-8"
            )
    return str(folder)


def _make_objects(fields: str, *rows: tuple) -> list[dict]:
    return [dict(zip(fields.split(), row, strict=True)) for row in rows]


def _make_document(
    uuid_rda: str, title: str, dc_date: str, **array_fields: list
) -> dict:
    optional_fields = "dc_type dc_language dc_description pid workflows rights relations keywords iscontributor institutions"
    null_defaults = dict.fromkeys(
        f"{optional_fields} pathways workinggroups interestgroups".split()
    )
    return (
        {"uuid_rda": uuid_rda, "title": title, "dc_date": dc_date}
        | null_defaults
        | array_fields
    )


_RIGHTS_FIELDS = "lod_pid name idOfType status lasttouch"
_RELATION_FIELDS = "uuid_relation uuid_relationtype relation lod_pid relation_type shortdescription description"
_PERSON_FIELDS = (
    "uuid_individual fullname country isAssociatedWith isMemberOf isCoChair"
)
_INSTITUTION_FIELDS = (
    "isType basedIn provides institution uuid_institution parent_institution"
)
_GROUP_FIELDS = "title description domain url"
_NULL_INSTITUTION = _make_objects(_INSTITUTION_FIELDS, (None,) * 6)

EXPECTED_DOCUMENTS = [
    _make_document(
        "r1",
        "Alpha",
        "2023-03-15",
        workflows=_make_objects(
            "uuid_workflow status description",
            ("w1", "adopted", "d1"),
            ("w2", "draft", ""),
        ),
        rights=_make_objects(_RIGHTS_FIELDS, ("l1", "CC-BY", "t1", "ok", "2024")),
        relations=_make_objects(
            _RELATION_FIELDS,
            ("x1", "rt1", "cites", "p1", "T", "s1", "d1"),
            ("x2", "rt1", "citedBy", "p1", "T", "s2", "d2"),
        ),
        keywords=["a", "b"],
        iscontributor=_make_objects(
            _PERSON_FIELDS,
            ("i1", "Ann", "NL", ["Lab B", "Uni A"], ["M1", "M2", "M1"], ["Chair Z"]),
            ("i2", "Bob", "DE", ["Uni A"], ["G1"], None),
        ),
        institutions=_make_objects(
            _INSTITUTION_FIELDS,
            (None, None, "Funder", "Lab B", "n2", "Uni A"),
            ("Academia", "BE", None, "Uni A", "n1", ""),
            ("Academia", "NL", None, "Uni A", "n1", ""),
        ),
        pathways=_make_objects(
            "uuid_pathway pathway description source", ("p1", "Path", "d", "src")
        ),
        workinggroups=_make_objects(_GROUP_FIELDS, ("WG1", "d", "dom", "u1")),
        interestgroups=_make_objects(_GROUP_FIELDS, ("IG1", "d", "dom", "u2")),
    ),
    _make_document(
        "r2",
        "Delta's",
        "2020-05-01",
        rights=_make_objects(_RIGHTS_FIELDS, ("l1", "CC-BY", "t1", "", "")),
        relations=_make_objects(
            _RELATION_FIELDS, ("x3", "rt2", "uses", "p2", "U", "s3", "d3")
        ),
        keywords=[""],
        iscontributor=_make_objects(_PERSON_FIELDS, ("i3", "Cy", "", None, None, None))
        * 2,
        institutions=_NULL_INSTITUTION,
        interestgroups=_make_objects(_GROUP_FIELDS, ("IG1", "d", "dom", "u2")),
    ),
    _make_document("r3", "Gamma", "60", institutions=_NULL_INSTITUTION),
    _make_document("r4", "Eps", "1900-02-28"),
]
