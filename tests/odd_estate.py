"""Edge-case test data for a small data estate. All addresses, numbers and model responses are synthetic."""

import json

from stewardry import Settings
from tests.support import SOURCE, WAREHOUSE, EstateBuilder, timestamp_at_day, path_of

_OWN_CONNECTION = Settings().lineage_connection


def build_pii_response(*classifications: tuple) -> str:
    """Build a well-formed JSON model response from (column, type, has_pii) tuples."""
    keys = ("column_name", "pi_classification_type", "has_pii")
    columns = [
        dict(zip(keys, classification, strict=True))
        for classification in classifications
    ]
    return json.dumps({"classifications": [{"table_name": "t", "columns": columns}]})


def add_edge_case_rows(estate: EstateBuilder) -> None:
    """Populate every table with edge-case rows."""
    for add_rows in (
        _files,
        _objects,
        _add_table_rows,
        _add_lineage_rows,
        _add_response_rows,
        _add_edit_rows,
        _add_log_rows,
    ):
        add_rows(estate)


def _files(estate: EstateBuilder) -> None:
    estate.file(
        "people.csv",
        '\ufeffId,ID,"Customer, Name", city ,,note,flag,signup-date',
        '1,1.5,"Ada ""A"" Test",x,,ada@example.com,TRUE,1',
        "",
        None,
        '2,"broken',
        "3,4,5,6,7,8,9,10,too long",
        '+4,.5,"a"b',
        '-5,1e3,it"s,NA,n/a,bo@example.org,false',
        "6,7.,NULL,y,null,(415) 555-0100 cy@example.net,True,2",
        "7,8,a;b (c),z,NaN,di@example.com,false,3",
        "8,9,q,z,,ed@example.com,false,4",
        "1234567890123456789,x",
    )
    estate.file(
        "people.2025-01.csv",
        "id,diagnosis,card",
        "1,x,0000-1111-2222-3333",
        "2\r,y,é0000111122223333",
    )
    estate.file("people.csv", "ID,note", "1,_0000111122223333", bucket="other")
    estate.file("late.csv", "n,fingerprint", *["1,2,3"] * 12, "", "1,a", "2.5,b")
    estate.file("orders.csv", "total;customer", "1;2")
    estate.file("x/a.b.csv", "only header")
    estate.file("Indonesia.csv", "\ufeff", "1")
    estate.file("headless.csv", "1,2", "3,4", first_line=2)
    estate.file("broken.csv", '"a,b', "1,2", None, "", '"')
    estate.file("undecodable.csv", None, "1")
    estate.file("stray.csv", "Customer Name,CITY,note,sign_up-date,id", "a,b,c,d,e")
    estate.file("UPPER.CSV", "mail", "a@example.com")
    estate.file(
        "long.csv", "text", '"' + 'a""' * 20_000 + '"', "a" * 30_000 + "@example.com"
    )
    for key in (
        "bare.csv",
        ".csv",
        "folder/",
        "заявки 1.csv",
        "empty.csv",
        "lower.csv",
        "onesided.csv",
    ):
        estate.listing(key)
    latest_listing = estate.listing(
        "people.csv",
        listed_at=timestamp_at_day(170),
        last_modified=timestamp_at_day(160),
        etag='""q"x""',
        storage_class="",
    )
    estate.add("object_listings", **latest_listing)
    estate.listing(
        "people.csv",
        listed_at=timestamp_at_day(2),
        last_modified=timestamp_at_day(175),
        content_type="text/plain",
    )
    estate.listing(
        "people.csv",
        "other",
        listed_at=timestamp_at_day(170),
        last_modified=timestamp_at_day(151),
    )
    estate.listing("new.csv", "third", last_modified=timestamp_at_day(152))
    watermarks = {
        "lake": " 2025-01-01T00:00:00.000001\n",
        "other": "2025-02-30T00:00:00",
        "gone": None,
    }
    for bucket, last_run in watermarks.items():
        estate.add("scan_state", bucket_name=bucket, last_run=last_run)


def _objects(estate: EstateBuilder) -> None:
    schema_description = "x Schema: 4 columns - id (int64) [e.g., a; b (c)]; NOTE (int64); gone (bool); plain; (x Schema: y (z)"
    estate.object_asset(
        "people.csv", qualified_name="old/people.csv", owner_users=[None], readme=""
    )
    estate.object_asset(
        "people.csv",
        description=schema_description,
        tag_names=["indonesia_pp71", None, "hr_restricted", "pii"],
    )
    estate.object_asset(
        "late.csv", description="Columns: n , ,other Columns: z", status="DELETED"
    )
    estate.object_asset(
        "orders.csv", None, qualified_name="s3/orders", user_description=" "
    )
    estate.object_asset(
        "archive/bare.csv.bak",
        description="Schema: a (b)",
        owner_groups=["g", None, ""],
    )
    estate.object_asset(
        "EMPTY.csv", announcement={"title": "t", "message": None}, create_time_ms=0
    )
    estate.object_asset("100%_ЗАЯВКИ 1.CSV", tag_names=["PII", "gdpr_equivalent"])
    glossary = [
        ("", "Glossary", ""),
        ("Money", "GlossaryCategory", "x"),
        ("Net", "BusinessTerm", "x"),
    ]
    for name, type_name, category in glossary:
        estate.asset(
            name,
            type_name,
            qualified_name=f"glossary/{name}",
            category_qn=category,
            user_description=name,
        )


def _add_table_rows(estate: EstateBuilder) -> None:
    pii_metadata = {
        "has_pii": "Yes",
        "pii_types": " Name,id ,id,None,,dna",
        "sensitive_columns": 'a "b", Customér_customer',
    }
    estate.table(
        "PEOPLE", SOURCE, "stale", qualified_name="deleted/PEOPLE", status="DELETED"
    )
    source_qn = estate.table(
        "PEOPLE",
        SOURCE,
        "id",
        "Id",
        "note",
        "flag",
        "city",
        pii_metadata=pii_metadata | {"sensitivity_level": "High"},
    )
    estate.table("PEOPLE", SOURCE, "id", qualified_name="younger/PEOPLE")
    warehouse_columns = ["ID", "iD", "NOTE", "CITY", "SIGNUP_DATE", "CUSTOMER_NAME"]
    warehouse_qn = estate.table(
        "PEOPLE",
        WAREHOUSE,
        *warehouse_columns,
        pii_metadata=pii_metadata,
        cia_rating={},
    )
    estate.column(warehouse_qn, "FLAG", status="DELETED", description="kept")
    estate.column(warehouse_qn, "Note", user_description=" ")
    estate.column(source_qn, "ssn", status="DELETED")
    estate.column("no_slash", "mart_key")
    for connection in (SOURCE, WAREHOUSE):
        estate.table("EMPTY", connection)
        estate.table("lower", connection, "a")
        estate.table(
            "LATE",
            connection,
            *(["n", *"abcdefghijklmop"] if connection == SOURCE else ["x"]),
        )
    estate.table("ONESIDED", WAREHOUSE, "a", "A")
    estate.table("ORDERS", SOURCE, "total")
    restricted_metadata = {"has_pii": "Yes", "sensitivity_level": "Restricted"}
    estate.table(
        "BOTH",
        "snowflake-from-postgres",
        "retina",
        pii_metadata=restricted_metadata,
        tag_names=["a,b", " c"],
    )
    estate.asset(
        "mart", "View", pii_metadata={"has_pii": "yes", "sensitivity_level": "high"}
    )
    estate.asset("board", "Dashboard")
    estate.add(
        "column_dictionary", table_name="PEOPLE", column_name="NOTE", description=" "
    )
    estate.add(
        "column_dictionary", table_name="LATE", column_name="X", description="miscased"
    )


def _add_lineage_rows(estate: EstateBuilder) -> None:
    source_qn = f"{SOURCE}/PEOPLE"
    warehouse_qn = f"{WAREHOUSE}/PEOPLE"
    file_qn = path_of("people.csv")
    now_ms = Settings().started().now_ms
    process_fields = {"connection_qn": _OWN_CONNECTION, "process_name": "x Load:"}
    for create_time_ms in (None, 0, now_ms - 300_000, now_ms - 299_999, now_ms + 5):
        estate.process(
            [source_qn], [file_qn], create_time_ms=create_time_ms, **process_fields
        )
    estate.process(
        [file_qn, file_qn, None],
        [warehouse_qn, file_qn, "unknown"],
        connection_qn=f"{_OWN_CONNECTION}/CORE",
    )
    estate.process([path_of("people.2025-01.csv")], [warehouse_qn, "deleted/PEOPLE"])
    estate.process([warehouse_qn], [file_qn, "mart"])
    estate.process(["mart", "snowflake-from-postgres/BOTH"], ["unknown"])
    estate.process(["unknown", *"abcde"], ["board", *"efghi"])
    estate.process(["f"], ["a"])
    estate.process(["alone"], ["alone"])
    estate.process(
        ["board"], [source_qn], status="DELETED", connection_qn=_OWN_CONNECTION
    )
    estate.process(None, [file_qn])
    estate.process(["lonely", file_qn], [])
    column_chain = [
        f"{source_qn}/ssn",
        f"{source_qn}/city",
        f"{warehouse_qn}/FLAG",
        "nowhere/c",
        "no_slash/mart_key",
        f"{source_qn}/city",
    ]
    for input_qn, output_qn in zip(column_chain, column_chain[1:]):
        estate.process([input_qn], [output_qn], type_name="ColumnProcess")


def _add_response_rows(estate: EstateBuilder) -> None:
    valid_response = build_pii_response(
        ("ID", "id", True),
        ("Customer, Name", "name", True),
        ("note", "not_pii", True),
        ("x", "id", True),
    )
    estate.response(
        "pii", path_of("people.csv"), f"Here it is:\n```json\n{valid_response}\n```"
    )
    estate.response(
        "pii", path_of("people.csv"), None, responded_at=timestamp_at_day(0)
    )
    estate.response("pii", path_of("people.csv", "other"), valid_response)
    estate.response(
        "pii", path_of("people.csv", "other"), None, error_message="timeout"
    )
    for key, text in {
        "people.2025-01.csv": build_pii_response(
            ("id", "id", "true"), (5, "id", True), ("card", None, True), ("id", "id", 1)
        ),
        "late.csv": "} nothing here {",
        "orders.csv": '{"classifications": [{"columns": [1, null]}], "classifications": []}',
        "stray.csv": '{"classifications": 1, "classifications": [{"columns": [null, [], {"column_name": "a"}]}]}',
        "long.csv": '{"classifications": [null]}',
        "x/a.b.csv": '{"classifications": []} and {"a": 1}',
        "broken.csv": valid_response,
        "bare.csv": '{"classifications": [],}',
    }.items():
        estate.response("pii", path_of(key), text)
    for table_qn, text in {
        f"{SOURCE}/PEOPLE": '```json\n{"id": "old", "id": " Key ", "note": 3, "flag": " ", "made_up": "x"}\n```',
        f"{WAREHOUSE}/PEOPLE": '{"CITY": "Town"}',
        f"{WAREHOUSE}/LATE": '{"x": "Unused"}',
        f"{WAREHOUSE}/lower": "{}",
        f"{SOURCE}/lower": '["a"]',
        f"{SOURCE}/ORDERS": "{'total': 'Sum'}",
        "no_slash": None,
    }.items():
        estate.response("column_descriptions", table_qn, text)
    estate.response("asset_description", path_of("people.csv"), " People.\n")
    estate.response("asset_description", path_of("stray.csv"), " ")
    estate.response("glossary_readme", "glossary/Net", None, error_message="")
    estate.response("glossary_readme", "glossary/", "\t# Title ")


def _add_edit_rows(estate: EstateBuilder) -> None:
    table_qn = f"{SOURCE}/PEOPLE"
    estate.add(
        "description_edits",
        **estate.edit(
            table_qn, "id", " newest ", edited_at=timestamp_at_day(3), editor="kim"
        ),
    )
    estate.edit(table_qn, "id", "older")
    estate.edit(table_qn, "id", " \n", edited_at=timestamp_at_day(4))
    estate.edit(table_qn, "note", "unchanged", has_changes=None)
    estate.edit(table_qn, "NOTE", "miscased")
    estate.edit(None, None, "aimless")
    for asset_qn, kind, text in [
        (table_qn, "asset_description", " "),
        (table_qn, "asset_description", ""),
        ("old/people.csv", "readme", "first"),
        ("old/people.csv", "readme", None),
        (None, "readme", "aimless"),
        ("missing", "readme", "lost"),
    ]:
        estate.edit(asset_qn, None, text, edit_kind=kind)


def _add_log_rows(estate: EstateBuilder) -> None:
    requests = [
        ("details", "s3", name)
        for name in (path_of("EMPTY.csv"), path_of("archive/bare.csv.bak"), "", None)
    ]
    requests += [
        ("details", asset_type, f"{SOURCE}/PEOPLE") for asset_type in (None, "s3", "S3")
    ]
    requests += [
        ("search", None, text)
        for text in ("a/PEOPLE", "people", "%_з", ".", "*", "x/", None, "e.c")
    ]
    for kind, asset_type, name in requests:
        request = {
            "requested_at": timestamp_at_day(1),
            "request_kind": kind,
            "asset_type": asset_type,
            "asset_qn": name,
        }
        estate.add("lookup_requests", **estate.add("lookup_requests", **request))
    estate.add("run_metrics", **estate.metric("scan", timestamp_at_day(1), 2.5))
    estate.metric("scan", timestamp_at_day(0.99), 0.0, succeeded=False)
    estate.metric("", timestamp_at_day(1), 7.0)
    column_key = {"bucket_name": "lake", "object_key": "people.csv", "column_no": 1}
    estate.add(
        "column_labels", labeled_at=timestamp_at_day(1), pii_label="id", **column_key
    )
    estate.add(
        "documents",
        text="a@example.com,b@example.com@example.org +1 (415) 555-0100 0000 1111 2222 33334",
    )
    estate.add("documents", text=None)
    estate.add("pages", html="<p>0000-1111-2222-3333</p>")
    estate.add("conversations", **estate.add("conversations", text="call 415-555-0100"))
