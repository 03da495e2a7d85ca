"""Schema of the catalogue graph: node tables, link tables and foreign keys.

All values are strings, and empty values are ``''`` rather than null. ``''`` is therefore a valid
join key, and a null in a result always indicates an unmatched join.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Tables = Mapping[str, DataFrame]

ROOT_TABLE = "resource"
DOCUMENT_ID = "uuid_rda"
DATE_COLUMN = "dc_date"
ROOT_FIELDS = ("title", "dc_date", "dc_type", "dc_language", "dc_description", "pid")
ROOT_COLUMNS = (DOCUMENT_ID, *ROOT_FIELDS)

# Node tables and their columns, as named in the source files. The first column is the key.
NODE_TABLES = {
    ROOT_TABLE: ROOT_COLUMNS,
    "individual": ("uuid_individual", "fullname", "country"),
    "institutions": ("uuid_institution", "english_name", "parent_institution"),
    "workflow": ("uuid_workflow", "workflowstate", "description"),
    "rights": ("lod_pid", "description", "type"),
    "relation": (
        "uuid_relation",
        "uuid_relationtype",
        "relation",
        "relation_type",
        "shortdescription",
        "description",
    ),
    "pathway": ("uuid_pathway", "pathway", "description", "source"),
    "orgtype": ("organisationtypeid", "organisationtype"),
    "institution_roles": ("institutionroleid", "institutionrole"),
    "workinggroup": ("uuid_workinggroup", "title", "description", "domains", "url"),
    "interestgroup": ("uuid_interestgroup", "title", "description", "domains", "url"),
}

# Link tables and their columns, as named in the source files.
LINK_TABLES = {
    "individual_resource": ("uuid_resource", "uuid_individual"),
    "subject_resource": ("uuid_resource", "keyword"),
    "resource_workflow": ("uuid_resource", "uuid_adoptionstate"),
    "resource_rights": ("uuid_resource", "lod_pid", "status", "lasttouch"),
    "resource_relation": ("uuid_resource", "uuid_relationtype", "lod_pid"),
    "resource_pathway": ("uuid_resource", "uuid_pathway"),
    "group_resource": ("uuid_resource", "uuid_group"),
    "individual_institution": ("uuid_rda_member", "uuid_institution"),
    "individual_member": ("uuid_individual", "institution"),
    "individual_groupall": ("uuid_individual", "group"),
    "individual_group": ("uuid_individual", "group_title"),
    "institution_country": ("uuid_institution", "country"),
    "institution_organisationtype": ("uuid_institution", "uuid_orgtype"),
    "institution_institutionrole": ("uuid_institution", "institutionroleid"),
}

# Node tables that have a change feed.
EDITABLE_NODES = ("individual", "institutions")

SOURCE_TABLES = NODE_TABLES | LINK_TABLES
RESOURCE_LINK_TABLES = tuple(
    name for name, columns in LINK_TABLES.items() if "uuid_resource" in columns
)

# The (node table, node column) pairs that each link column may reference.
_FOREIGN_KEY_TARGETS = {
    "uuid_resource": ((ROOT_TABLE, DOCUMENT_ID),),
    "uuid_individual": (("individual", "uuid_individual"),),
    "uuid_rda_member": (("individual", "uuid_individual"),),
    "uuid_institution": (("institutions", "uuid_institution"),),
    "uuid_adoptionstate": (("workflow", "uuid_workflow"),),
    "lod_pid": (("rights", "lod_pid"),),
    "uuid_relationtype": (("relation", "uuid_relationtype"),),
    "uuid_pathway": (("pathway", "uuid_pathway"),),
    "uuid_group": (
        ("workinggroup", "uuid_workinggroup"),
        ("interestgroup", "uuid_interestgroup"),
    ),
    "uuid_orgtype": (("orgtype", "organisationtypeid"),),
    "institutionroleid": (("institution_roles", "institutionroleid"),),
}

# Foreign keys of each link table. resource_relation.lod_pid is excluded because
# it is a public identifier that may refer to something outside the catalogue.
FOREIGN_KEYS = {
    table: {
        column: _FOREIGN_KEY_TARGETS[column]
        for column in columns
        if column in _FOREIGN_KEY_TARGETS
        and (table, column) != ("resource_relation", "lod_pid")
    }
    for table, columns in LINK_TABLES.items()
}
