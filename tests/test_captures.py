"""Tests for decoding gateway responses. The malformed responses and the sign-in page are synthetic test data."""

from tests.builders import (
    NAN,
    at,
    make_register_block,
    make_device_config_block,
    floats_to_words,
    make_coil_frame,
    rows,
    table,
    make_xml_payload,
)
from wattfleet.jobs.ingest import ingest_polls
from wattfleet.operators import gateways
from wattfleet.sources import coils, devices, registers, xml_polls
from wattfleet.sources.rejects import REJECTED_CAPTURES_TABLE, find_rejected_captures
from wattfleet.sources.store import Store
from wattfleet.standard import build_standard_coils


def make_xml_polls(spark, *payloads: str | None):
    return table(
        spark,
        "xml_polls",
        [(seq, "A", at(seq), payload) for seq, payload in enumerate(payloads)],
    )


def test_float_decoding_requires_both_register_words(spark, catalog):
    captures = [
        make_register_block(1, 0x1000, [0x4368, 0x8000]),
        make_register_block(1, 0x1000, [0x4368, 0x8000]),
        make_register_block(2, 0x101F, [0, *floats_to_words(-100, NAN), 0]),
        make_register_block(3, 0x1000, floats_to_words(1), code=0x84),
        make_register_block(4, 2**31 - 1, floats_to_words(1)),
    ]
    decoded = registers.decode_float_values(
        table(spark, "register_blocks", captures), catalog.measures
    )
    assert rows(decoded, "measure", "value") == [
        ("p1", -100),
        ("p2", None),
        ("v1n", 232.5),
    ]


def test_decodes_sign_magnitude_integers(spark, catalog):
    words_by_address = {
        0x00: [3, 0x8270],
        0x18: [0x83B6],
        0x1C: [0x8000, 0x16, 0xE360],
        0x40: [0xC350],
        0x100: [1, 0, 0, 7],
    }
    blocks = table(
        spark,
        "register_blocks",
        [
            make_register_block(1, address, words)
            for address, words in words_by_address.items()
        ],
    )
    assert rows(
        registers.decode_integer_values(blocks, catalog.measures),
        "measure",
        "raw_value",
        "value",
    ) == [
        ("f", 50_000, 50),
        ("kwh1_imp", 2**32, 429496729.6),
        ("p1", -1_500_000, -1500),
        ("pf1", -950, -0.95),
        ("v1n", 230_000, 230),
    ]


def test_lowest_address_block_takes_precedence_even_if_value_is_null(spark, catalog):
    captures = [
        make_register_block(1, 0x1002, floats_to_words(7, 8)),
        make_register_block(1, 0x1000, floats_to_words(1, NAN)),
        make_register_block(1, 4, [0, 9000]),
    ]
    blocks = table(spark, "register_blocks", captures)
    voltages = catalog.resolve([0, 1, 2, 3])
    assert rows(
        registers.build_poll_snapshots(blocks, voltages), "n_covered", "values"
    ) == [(3, [1, None, 8, None])]
    assert rows(
        registers.build_poll_snapshots(blocks, voltages, with_integers=True), "values"
    ) == [([1, None, 9, None],)]


def test_poll_requires_well_formed_xml_and_correct_parameter_count(spark):
    valid_payload = make_xml_payload({0: 1})
    expected_reasons = {
        valid_payload: None,
        f'<?xml version="1.0"?>\n<!-- <a> -->\n{valid_payload.replace("root", "values")}\n<!-- end -->\n': None,
        valid_payload.replace("<root>", '<root unit="a/>b">'): None,
        None: "no_reply",
        "": "bad_xml",
        valid_payload[:-1]: "bad_xml",
        valid_payload.removesuffix("</root>"): "bad_xml",
        valid_payload.replace("</sn>", ""): "bad_xml",
        make_xml_payload({5: "&"}): "bad_xml",
        valid_payload + "junk": "bad_xml",
        valid_payload + valid_payload: "bad_xml",
        make_xml_payload(count=166): "wrong_count",
        "<html><body><p>Sign in</p></body></html>": "wrong_count",
        "<root/>": "wrong_count",
    }
    parsed = xml_polls.parse_polls(make_xml_polls(spark, *expected_reasons))
    assert rows(parsed, "seq", "reason") == list(enumerate(expected_reasons.values()))


def test_unparseable_fields_in_valid_poll_are_null(spark, catalog):
    payloads = [
        make_xml_payload({0: "01", 1: "---", 2: " 5", 3: ""}, clock="3/2/2024 7:05:09"),
        make_xml_payload(clock="0/0/0 0:00:00").replace(">A<", "><"),
    ]
    assert rows(
        xml_polls.parse_valid_polls(
            make_xml_polls(spark, *payloads), catalog.measures[:5]
        ).drop("meter_id", "ts")
    ) == [
        (0, "A", at(7 * 3600 + 309, days=-34), [1, None, None, None, None]),
        (1, None, None, [None] * 5),
    ]


def test_failed_polls_forward_fill_entire_last_valid_snapshot(spark, catalog):
    polls = make_xml_polls(
        spark,
        None,
        make_xml_payload({0: 230, 19: 5}),
        make_xml_payload({0: 231}),
        "",
        make_xml_payload({0: 9}, count=166),
    )
    filled = gateways.forward_fill_failed_polls(
        polls.union(polls), catalog.resolve([0, 19])
    )
    assert rows(filled.drop("meter_id", "ts")) == [
        (0, True, None, None, None, None),
        (1, False, 1, 0, 230, 5),
        (2, False, 2, 0, 231, None),
        (3, True, 2, 1, 231, None),
        (4, True, 2, 2, 231, None),
    ]


def test_decodes_device_configuration_words(spark, catalog):
    blocks = table(
        spark,
        "device_blocks",
        [make_device_config_block(1, changes={8: 5, 23: 0x8205, 24: 0x00E9})] * 2,
    )
    columns = (
        "serial",
        "m_serial",
        "model_amps",
        "model_wires",
        "firmware",
        "hardware",
        "full_scale_a",
        "wiring",
    )
    [actual] = rows(devices.device_info(blocks), *columns)
    assert actual == ("TM00000001", "\0é00000001", 80, 4, "2.13", "0.05", 80, "3P4W")
    status = devices.decode_partial_counter_status(blocks, catalog.in_group("partial"))
    assert rows(status, "bit_no", "is_set") == [
        (bit, bit in (0, 2, 9)) for bit in range(10)
    ]


def test_reverting_to_earlier_settings_creates_new_version(spark):
    firmware = [(0, 100), (90_000, 100), (90_000, 101), (200_000, 100)]
    blocks = [
        make_device_config_block(seq, second, {7: version})
        for seq, (second, version) in enumerate(firmware)
    ]
    history = gateways.build_setting_history(
        devices.device_info(table(spark, "device_blocks", blocks))
    )
    assert rows(
        history, "version_no", "valid_from", "valid_to", "n_reads", "firmware"
    ) == [
        (1, at(0), at(90_000), 2, "1.00"),
        (2, at(90_000), at(200_000), 1, "1.01"),
        (3, at(200_000), None, 1, "1.00"),
    ]


def test_reserved_bits_and_truncated_frames_do_not_trigger_alarms(spark):
    frames = table(
        spark,
        "coil_frames",
        [make_coil_frame(1, 0, 1, 14, 16, 32), make_coil_frame(2, 0, 1, length=39)],
    )
    assert coils.decode_coil_states(frames, build_standard_coils()).count() == 26
    assert rows(coils.decode_active_coils(frames, build_standard_coils()), "code") == [
        ("F",),
        ("OV1",),
        ("UI3",),
    ]
    assert rows(
        find_rejected_captures("coil_frames", frames), "seq", "start_addr", "reason"
    ) == [(2, -1, "wrong_length")]


def test_rejected_capture_reports_first_matching_reason(spark):
    blocks = [
        (0, "A", at(), None, 0x500, 300, None),
        (1, "A", at(), 0x84, 0x500, 300, []),
        make_register_block(2, 0x500, [0] * 256),
        (3, "A", at(), 4, 0x501, 33, None),
        make_register_block(4, 0x501, [0] * 33),
        make_device_config_block(5, changes={5: 7}),
        make_device_config_block(6),
    ]
    rejects = rows(
        find_rejected_captures(
            "device_blocks", table(spark, "device_blocks", blocks * 2)
        ),
        "seq",
        "reason",
        "raw",
    )
    expected_reasons = [
        "no_reply",
        "error_code",
        "too_many_words",
        "wrong_length",
        "wrong_block",
        "unknown_value",
    ]
    assert [reason for _, reason, _ in rejects] == expected_reasons
    assert (
        rejects[1][2]
        == '{"function_code":132,"start_addr":1280,"num_words":300,"words":[]}'
    )


def test_ingest_polls_is_idempotent(spark, catalog, tmp_path):
    captures = [
        make_register_block(0, 0x1000, floats_to_words(230)),
        make_register_block(1, 0x50B, [1]),
        make_register_block(2, 0, [], code=0x84),
    ]
    store = Store(spark, str(tmp_path))
    for _ in range(2):
        xml_polls_df = make_xml_polls(spark, make_xml_payload({0: 231, 165: 1}), None)
        ingest_polls(
            table(spark, "register_blocks", captures), xml_polls_df, store, catalog
        )
    assert rows(store.read(), "transport", "seq", "n_values", "v1n") == [
        ("register", 0, 1, 230),
        ("register", 1, 0, None),
        ("xml", 0, 1, 231),
    ]
    assert rows(store.read(REJECTED_CAPTURES_TABLE), "reason") == [
        ("error_code",),
        ("no_reply",),
    ]
