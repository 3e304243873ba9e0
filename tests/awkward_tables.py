"""Small edge-case input tables. All values are synthetic, and many are intentionally malformed.

Rows are sampled from a few edge-case values per column to produce key collisions, tied and
boundary timestamps, and every combination of null and ''.
"""

import json
from random import Random

from tests.support import SCOPES, at
from watchfloor.functions.events import DETAIL_COLUMNS, SOURCE_FIELD_NAMES
from watchfloor.plans.blocklist.entries import OS_TYPES

TEXTS = [
    None,
    "",
    " ",
    "plain",
    "Plain",
    ' a,"b"\\ ',
    "two\r\nlines",
    "é西",
    "\U0001f600",
    "～",
]
HASHES = [digit * length for digit in "a1f" for length in (32, 40, 64)]
SCOPE_IDS = [scope["scope_id"] for scope in SCOPES] + ["deleted", "never-known"]
AGENTS = [None, "", "hot", "hot", "hot", "0-held", "quiet"]
ALERT_IDS = [f"alert-{n:03d}" for n in range(1, 25)] + ["stranger"]
TIMES = [
    at(minutes=minutes, microseconds=micros)
    for minutes in (-135, 0, 10, 20, 60, 105, 720, 780, 1200, 1430, 1440, 1590)
    for micros in (-1, 0, 0, 1, 999)
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    return {
        "scopes": SCOPES,
        "telemetry": _generate_telemetry(rng),
        "report_requests": _generate_report_requests(rng),
        "alerts": _generate_alerts(rng),
        "resolve_requests": _generate_resolve_requests(rng),
        "action_responses": _generate_action_responses(rng),
        "api_responses": [_generate_response(rng) for _ in range(500)],
        **generate_hash_tables(rng),
    }


def generate_hash_tables(
    rng: Random, requests: int = 90, entries: int = 30
) -> dict[str, list[dict]]:
    """Generate input tables for the blocklist jobs from a small shared set of hashes."""
    hash_variants = [
        variant
        for value in HASHES
        for variant in (value, value, value.upper(), f"\xa0{value}\t\r")
    ] + ["", " ", "a" * 39, "g" * 40, "１" * 32, "not a hash"]
    commented_lines = [f"{text} # seen" for text in hash_variants[::3]] + [
        "# only a comment"
    ]
    booleans = [True, False]
    return {
        "blocklist": _random_rows(
            rng,
            entries,
            entry_type=["black_hash"] * 5 + ["white_hash"],
            sha1_value=hash_variants + [None] * 5,
            sha256_value=hash_variants + [None] * 60,
            os_type=[*OS_TYPES, "windows", "Linux"],
            scope_id=SCOPE_IDS,
            scope_path=TEXTS,
            scope_name=TEXTS,
            entry_source=TEXTS,
            created_at=[None, at(), at(days=-1)],
        ),
        "indicators": _with_duplicates(
            rng,
            "indicator_id",
            _random_rows(
                rng,
                150,
                ioc_value=[*hash_variants, None],
                ioc_type=[
                    "MD5",
                    "SHA1",
                    "sha1",
                    "Sha256",
                    "SHA256",
                    " SHA1",
                    "URL",
                    None,
                ],
                feed_source=TEXTS,
                ioc_name=TEXTS,
                scope_id=SCOPE_IDS,
                created_at=[at(), at(hours=1), at(hours=2)],
            ),
        ),
        "reputation": [
            {"sha1_value": "a" * 40, "verdict": "malicious"},
            {"sha1_value": "1" * 40, "verdict": ""},
            {"sha1_value": "F" * 40, "verdict": "malicious"},
            {"sha1_value": "e" * 40, "verdict": None},
            {"sha1_value": "a" * 32, "verdict": "malicious"},
        ],
        "hash_requests": _random_rows(
            rng,
            requests,
            requested_at=[at(), at(hours=1), at(hours=2)],
            command=["check", "add", "remove"] * 4 + ["add", "add", "Check"],
            scope_ids=_random_lists(rng, SCOPE_IDS, 3),
            inline_hashes=_random_lists(rng, hash_variants + commented_lines[:3], 3),
            os_types=_random_lists(rng, [*OS_TYPES, "all"] * 4 + ["Windows"], 3),
            include_parents=booleans,
            include_children=booleans,
            with_intel=booleans,
            with_verdict=booleans,
            do_apply=[True, True, True, False],
            description=TEXTS,
            entry_source=TEXTS,
        ),
        "hash_lines": _random_rows(
            rng,
            2 * requests,
            request_id=range(1, requests + 3),
            line_text=hash_variants + commented_lines,
        ),
    }


def _random_rows(rng: Random, count: int, **choices) -> list[dict]:
    return [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(count)
    ]


def _random_lists(rng: Random, values: list, max_length: int) -> list[list]:
    return [[]] * 3 + [
        rng.choices(values, k=rng.randint(1, max_length)) for _ in range(40)
    ]


def _with_duplicates(rng: Random, id_column: str, rows: list[dict]) -> list[dict]:
    rows = [{id_column: n - 5, **row} for n, row in enumerate(rows)]
    return rows + rng.choices(rows, k=len(rows) // 4)


def _generate_telemetry(rng: Random) -> list[dict]:
    rows = _random_rows(
        rng,
        400,
        event_ts=TIMES,
        received_at=TIMES,
        event_type=[
            "Process Creation",
            "Process Creation ",
            "process creation",
            "Login",
            "",
            None,
        ],
        agent_uuid=AGENTS + [f"rare-{n}" for n in range(8)],
        endpoint_name=TEXTS,
        endpoint_type=["kubernetes node", "Kubernetes Node", "server", "", None],
        group_id=[*SCOPE_IDS, "", None],
        container_image=[None, "", " ", "web:1", "web:1", "Web:1"],
        container_image_sha256=[
            None,
            "",
            "a" * 64,
            "A" * 64,
            f" {'f' * 64}\n",
            "a" * 40,
        ],
        container_labels=TEXTS,
        container_name=[None, "", "web"],
        cluster_name=[None, "", "prod", " "],
        pod_namespace=[None, ""],
        pod_labels=[*TEXTS, "a=1,a=1, a = 1", "a=b=c,flag,,=x", "k=\xa0v\n,K=v"],
        pod_name=[None, "", "pod"],
        task_cluster=[None, "", "ecs"],
        task_arn=[None, None, "", "arn"],
        task_service_name=[None, "", *(f"service-{n}" for n in range(20))],
    )
    return _with_duplicates(rng, "event_id", rows)


def _generate_report_requests(rng: Random) -> list[dict]:
    start_times = [
        "2026-03-02",
        "\xa02026-03-02T00:10Z\t",
        "2026-03-02 05:50:00.0009999+05:30",
    ]
    end_times = ["2026-03-03", "2026-03-02T13:00", "2026-03-02T00:20:00.001-00:00"]
    invalid_times = [
        "2026-02-30",
        "2026-03-02T25:00",
        "2026-3-2",
        " ",
        "today",
        "2026-03-02T10:00 UTC",
    ]
    return _random_rows(
        rng,
        80,
        requested_at=TIMES,
        start_text=[*start_times, "", None] * 6 + invalid_times,
        end_text=[*end_times, "", None] * 6 + invalid_times,
        window_hours=[-1, 0, 1, 24, 100],
        container_scope=["k8s", "all"] * 6 + ["K8S"],
        slice_minutes=[7, 60, 60, 60, 60, 60, 0, 2**31 - 1],
        min_slice_minutes=[1] * 9 + [0, 61],
        split_minutes=[0, 0, 0, 420, 420, 90, -60],
    )


def _generate_alerts(rng: Random) -> list[dict]:
    common_choices = {
        "alert_status": ["NEW"] * 6 + ["new", "RESOLVED", None],
        "analyst_verdict": [None, "", "TRUE_POSITIVE", "FALSE_POSITIVE_USER_ERROR"],
        "detection_product": ["Identity"] * 6 + ["Identity ", None],
        "severity": ["High", "Low", "", None],
        "site_id": ["site", "lab", "deleted", None],
        "group_id": ["group", None],
        "asset": [
            None,
            *({"agent_uuid": agent, "endpoint_name": 'é"'} for agent in AGENTS),
        ],
        "notes": [None, [], ["first", ""], ['closed as "flood", in bulk', "later"]],
    }
    background_choices = {
        "alert_name": ["a=b", "", None],
        "account_id": ["account", "account", "other", "site", None],
        "detected_at": [*TIMES, None, at(days=-6)],
    }
    flood_choices = {
        "alert_name": ["flood"],
        "detected_at": [at(minutes=minutes) for minutes in (0, 59, 60, 119, 180, 181)],
    }
    return _random_rows(rng, 90, **common_choices, **background_choices) + _random_rows(
        rng, 60, **common_choices, **flood_choices
    )


def _generate_resolve_requests(rng: Random) -> list[dict]:
    clause = '{"fieldId": "severity", "stringEqual": {"value": "High"}}'
    json_filters = [
        f"[{clause}]",
        f"[{clause}, {clause}]",
        "[]",
        clause,
        f"[{clause}] x",
        f"[{clause}",
    ]
    json_filters += ["[null]", "null", " ", f"[{clause.replace('"High"', '1')}]"]
    shorthand_filters = [
        "name=a=b",
        "\tseverity =High",
        "severity=",
        "severity=Low",
        "id=alert-003",
    ]
    common_choices = {
        "scope_type": ["ACCOUNT", "SITE", "GROUP"] * 5 + ["TENANT", None],
        "scope_ids": _random_lists(rng, ["account", "site", "group", "other"], 5),
        "match_all": [True, False],
        "do_resolve": [True, False],
        "set_status": [None] * 5 + ["", "RESOLVED", "In_Progress", "OPEN\n"],
        "verdict": [None] * 8 + ["", "TRUE_POSITIVE", "1st"],
        "note": [None, "", "note"],
        "batch_size": [0, 1, 7, 7, 250, 250, 2**31 - 1],
    }
    shorthand_choices = {
        "product_filter": [None, "", "Identity"],
        "status_filter": [None, "", "NEW"],
        "filters": [[]] * 20
        + _random_lists(
            rng, shorthand_filters * 5 + ["severity", "=x", "detectedAt=x"], 2
        ),
        "filter_json": [None] * 8 + ["", "[]"],
    }
    return _random_rows(rng, 90, **common_choices, **shorthand_choices) + _random_rows(
        rng, 60, **common_choices, filter_json=json_filters
    )


def _generate_action_responses(rng: Random) -> list[dict]:
    id_lists = [None] * 10 + _random_lists(rng, ALERT_IDS, 10)
    actions = _random_rows(
        rng,
        40,
        action_id=["statusUpdate", "analystVerdictUpdate", "addNote"] * 2 + ["", None],
        success_ids=[*id_lists, *[ALERT_IDS] * 20],
        failure_ids=id_lists,
        skip_ids=id_lists,
    )
    rows = _random_rows(
        rng,
        16,
        run_id=[1, 2],
        received_at=[at(), at(seconds=1)],
        alert_ids=_random_lists(rng, ALERT_IDS, 10),
        result_type=[
            "ActionsTriggered",
            "ActionsTriggered",
            "TriggerActionsError",
            None,
        ],
        actions=[None] * 4 + _random_lists(rng, actions, 4),
        error_messages=[None, [], ["no", "", "never; ever"]],
    )
    return _with_duplicates(
        rng, "response_id", [{"batch_no": 1, **row} for row in rows]
    )


def _random_json_object(rng: Random, **values) -> dict:
    """Build a JSON object with fields randomly omitted or set to null."""
    present_fields = {
        name: value for name, value in values.items() if rng.random() > 0.07
    }
    return {
        name: None if rng.random() < 0.07 else value
        for name, value in present_fields.items()
    }


def _random_json_array(rng: Random, make_item) -> list:
    return [
        None if rng.random() < 0.1 else make_item()
        for _ in range(rng.choice([0, 0, 1, 3]))
    ]


def _generate_response_body(rng: Random, api_kind: str) -> dict:
    choice = rng.choice
    source_fields = [SOURCE_FIELD_NAMES[name] for name in DETAIL_COLUMNS]
    field_values = [*TEXTS, "hot", "hot", "7", 7, -2.5, 12.0, '{"special":"NaN"}']
    field_values += [{"special": name} for name in ("NaN", "+infinity", "-infinity")]
    status = choice(["success"] * 8 + ["partial", "error/server"])
    cursor = choice(["", "next"])
    errors = choice([[]] * 9 + [[{"message": "denied"}], [None]])

    def make_fields(max_fields: int) -> dict:
        return {
            name: choice(field_values)
            for name in rng.sample(source_fields, rng.randint(0, max_fields))
        }

    def make_event() -> dict:
        return _random_json_object(rng, attributes=make_fields(10), **make_fields(3))

    def make_alert_node() -> dict:
        timestamps = [
            "2026-03-02T01:00:00.5+01:00",
            "2026-03-02T00:00:00",
            "2026-03-02",
            "soon",
        ]
        fields = {
            "id": choice([*ALERT_IDS, ""]),
            "name": choice(TEXTS),
            "detectedAt": choice(timestamps),
        }
        extra_value = choice([1, 1.5, "1", True, [], {"a": None}, None])
        return choice(
            [{}]
            + [_random_json_object(rng, **fields, status="NEW", Status=extra_value)] * 6
        )

    def make_blocklist_entry() -> dict:
        type_fields = {
            "type": choice(["black_hash"] * 4 + ["white_hash"]),
            "osType": choice(["linux", ""]),
        }
        text_fields = {
            "id": f"entry-{rng.randint(20, 40)}",
            "description": choice(TEXTS),
        }
        return _random_json_object(
            rng, **type_fields, **text_fields, value=choice(HASHES), scopeId="site"
        )

    def make_indicator() -> dict:
        ioc_value = choice(["a" * 40, f"\xa0{'A' * 40}", "a" * 39])
        ioc_type = choice(["sha1", "SHA1", " SHA1"])
        return _random_json_object(
            rng,
            value=ioc_value,
            type=ioc_type,
            source=choice(TEXTS),
            name=choice(TEXTS),
        )

    if api_kind in ("counts", "detail"):
        column_names = [
            "agent.uuid",
            "eventCount",
            *rng.choices(source_fields, k=3 * (api_kind == "detail")),
        ]
        header = [
            _random_json_object(rng, name=name)
            for name in rng.sample(column_names, len(column_names))
        ]
        rows = _random_json_array(
            rng,
            lambda: rng.choices(
                field_values, k=choice([0, 1] + [len(column_names)] * 6)
            ),
        )
        omitted_count = choice([0, 3])
        return _random_json_object(
            rng, status=status, columns=header, values=rows, omittedEvents=omitted_count
        )
    if api_kind == "events":
        events = _random_json_array(rng, make_event)
        return _random_json_object(
            rng, status=status, matches=events, continuationToken=cursor
        )
    if api_kind == "alerts":
        page_info = _random_json_object(
            rng, hasNextPage=choice([True, False]), endCursor=cursor
        )
        edges = _random_json_array(
            rng, lambda: _random_json_object(rng, node=make_alert_node())
        )
        alerts = _random_json_object(rng, pageInfo=page_info, edges=edges)
        return _random_json_object(
            rng, errors=errors, data=_random_json_object(rng, alerts=alerts)
        )
    items = _random_json_array(
        rng, make_blocklist_entry if api_kind == "blocklist" else make_indicator
    )
    return _random_json_object(
        rng, errors=errors, data=items, pagination={"nextCursor": cursor}
    )


def _generate_response(rng: Random) -> dict:
    api_kinds = ["counts", "detail", "events", "alerts", "blocklist", "indicators"]
    api_kind = rng.choice(api_kinds * 8 + ["mystery"])
    run_id = rng.randint(1, 15)
    body = json.dumps(
        _generate_response_body(rng, api_kind), indent=rng.choice([None, 1])
    )
    malformed_bodies = [
        None,
        "",
        "<html>",
        "null",
        f"[{body}]",
        body[:-1],
        body + body,
        body + "}",
    ]
    page_no = rng.choice([1, 1, 1, 2, 2, 3])
    return {
        "api_kind": api_kind,
        "run_id": run_id,
        "fetch_id": run_id * 100 + rng.randint(1, 3),
        "page_no": page_no,
        "request_cursor": rng.choice([None, ""] + ["next"] * 6 * (page_no - 1)),
        "slice_start_ms": rng.choice([0] * 6 + [60_001] * 3 + [None]),
        "slice_end_ms": 120_001,
        "asked_hash": rng.choice(["a" * 40] * 5 + [None]),
        "asked_type": "SHA1",
        "received_at": rng.choice([at(), at(seconds=1)]),
        "http_status": rng.choice([200] * 20 + [503, None]),
        "body": rng.choice([body] * 60 + malformed_bodies),
    }
