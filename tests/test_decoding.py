"""Tests for decoding JSON messages and CSV logs. All corrupt payloads are synthetic."""

import json
import math

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from skysift.schema import READINGS, SAMPLE_FIELDS, build_sample_schema
from skysift.sources.csv_logs import decode_csv_files
from skysift.sources.dataset import read_telemetry
from skysift.sources.json_messages import (
    decode_json_files,
    decode_leniently,
    decode_messages,
    encode_messages,
    extract_payload_keys,
    run_encode_messages,
)
from tests.compare import assert_same_rows
from tests.samples import make_telemetry_df, values

nullable_longs = st.none() | st.integers(-(2**63), 2**63 - 1)
any_sample = st.fixed_dictionaries(
    {
        "timestamp": nullable_longs,
        "seq": nullable_longs,
        "flight_id": st.none() | st.text(),
    }
    | dict.fromkeys(READINGS, st.none() | st.floats())
)


def messages(spark, *payloads):
    encoded = [(text.encode() if isinstance(text, str) else text,) for text in payloads]
    return spark.createDataFrame(encoded, "value binary")


def files(spark, *contents):
    return spark.createDataFrame([(content,) for content in contents], "content string")


def drop_null_fields(df) -> list[dict]:
    """Collect each row as a dict of its non-null fields."""
    return [
        {k: v for k, v in row.asDict().items() if v is not None} for row in df.collect()
    ]


@pytest.mark.parametrize(
    ("payload", "fields"),
    [
        (
            '{"seq": 1, "flight_id": " a,B ", "ax": 2}',
            {"seq": 1, "flight_id": " a,B ", "ax": 2.0},
        ),
        ('{"SEQ": 1, "diag": {"seq": 2}, "ax": 1e-3}', {"ax": 0.001}),
        (
            '{"seq": "1", "ax": "2", "ay": true, "az": [1], "gx": {}, "gy": 5}',
            {"gy": 5.0},
        ),
        ('{"timestamp": 1.5, "seq": 99999999999999999999, "ax": 1}', {"ax": 1.0}),
        (
            '{"ax": NaN, "ay": "NaN", "az": -Infinity}',
            dict(ax=math.nan, ay=math.nan, az=-math.inf),
        ),
        (' {"seq": 1}\r\n', {"seq": 1}),
    ],
)
def test_invalid_field_does_not_affect_other_fields(spark, payload, fields):
    decoded_df = decode_messages(messages(spark, payload), "value")
    assert drop_null_fields(decoded_df) == [pytest.approx(fields, nan_ok=True)]


def test_malformed_message_decodes_to_null_row(spark):
    malformed = [
        None,
        "",
        "null",
        "7",
        '[{"seq": 1}]',
        '{"seq": 1, "ax": 2',
        '{"seq": 1} and more',
    ]
    malformed += [
        '{"seq": 1}{"seq": 2}',
        '{"seq": 1},{"seq": 2}',
        '{"seq": 1}]}',
        "{'seq': 1}",
    ]
    malformed += ['{"seq": 1, "diag": {"a": 1}', b'{"seq": 1, "flight_id": "\xff"}']
    assert drop_null_fields(decode_messages(messages(spark, *malformed), "value")) == [
        {}
    ] * len(malformed)


def test_lenient_decoding_recovers_legacy_firmware_messages(spark):
    legacy = '{"drone_id": "D", "timestamp_ms": "12", "seq": "3", "ax": "1.5", "ay": NaN, "az": "x"}'
    mixed = '{"drone_id": "D", "flight_id": "F", "timestamp": 1.5, "timestamp_ms": 2}'
    recovered = {"timestamp": 12, "seq": 3, "flight_id": "D", "ax": 1.5, "ay": math.nan}
    assert drop_null_fields(
        decode_leniently(messages(spark, legacy, mixed), "value")
    ) == [
        pytest.approx(recovered, nan_ok=True),
        {"flight_id": "F"},
    ]


def test_skips_blank_json_lines_and_isolates_malformed_lines(spark):
    content = '{"seq": 1}\r\n\r\n   \n{"seq": 2, "ax":\n{"seq": 3}'
    assert drop_null_fields(decode_json_files(files(spark, content, ""))) == [
        {"seq": 1},
        {},
        {"seq": 3},
    ]


@pytest.mark.parametrize("key", [" spaced ", 'an "escaped" one'])
def test_extract_payload_keys_infers_json_types(spark, key):
    payload = '{"a": 1, "b" : "1", "c": NaN, "d": "true", "e": true, "f": null, "g": {"x": 1}, '
    payload += json.dumps(key) + ': "{", "h": [], "": 0, "a": "last"}'
    assert dict(
        values(extract_payload_keys(messages(spark, payload, "[1]", None), "value"))
    ) == {
        **dict.fromkeys(["a", "b", "d", key], "string"),
        **dict.fromkeys(["c", ""], "number"),
        **{"e": "boolean", "f": "null", "g": "object", "h": "array"},
    }


@given(st.lists(any_sample, min_size=10, max_size=20))
@example(
    [
        dict.fromkeys(SAMPLE_FIELDS)
        | {"flight_id": 'a"\\\n ', "ax": -0.0, "ay": math.nan}
    ]
)
def test_encode_decode_round_trip_preserves_samples(spark, samples):
    encoded_df = encode_messages(make_telemetry_df(spark, samples))
    decoded_rows = decode_messages(encoded_df, "raw", keep=["raw", "fields"]).collect()
    for original, row in zip(samples, decoded_rows, strict=True):
        assert [repr(row[name]) for name in SAMPLE_FIELDS] == [
            repr(original[name]) for name in SAMPLE_FIELDS
        ]
        non_null_fields = {
            name for name, value in original.items() if value is not None
        }
        assert json.loads(row.raw, parse_constant=pytest.fail).keys() == non_null_fields
        assert row.fields == len(non_null_fields) and "\n" not in row.raw


def test_encode_decode_round_trip_preserves_dataset(spark, odd_dataset):
    decoded_df = decode_messages(run_encode_messages(spark, odd_dataset), "raw")
    assert_same_rows(decoded_df, read_telemetry(spark, odd_dataset).drop("ingest_ts"))


@pytest.mark.parametrize(
    ("content", "samples"),
    [
        pytest.param("", [], id="empty"),
        pytest.param("seq,ax\r\n", [], id="only a header"),
        pytest.param(
            "ax,Seq,x,seq\n1,2,3,4", [{"ax": 1.0, "seq": 4}], id="exact names"
        ),
        pytest.param(
            "seq,ax\r\n1\r\n\r\n2,3,4\r\n",
            [{"seq": 1}, {"seq": 2, "ax": 3}],
            id="ragged",
        ),
        pytest.param(
            "seq,ax\novf,1\n1.5,ovf\n,\n", [{"ax": 1.0}, {}, {}], id="not numbers"
        ),
        pytest.param(
            "seq\n1\nseq\n2", [{"seq": 1}, {}, {"seq": 2}], id="repeated header"
        ),
        pytest.param("\nseq\n1", [{}, {}], id="empty header"),
        pytest.param(
            '"seq",flight_id\n"1","a,""b"""',
            [{"seq": 1, "flight_id": 'a,"b"'}],
            id="quoted",
        ),
        pytest.param(
            'flight_id\n a \n""', [{"flight_id": " a "}, {}], id="white space is kept"
        ),
    ],
)
def test_decodes_csv_files(spark, content, samples):
    assert drop_null_fields(decode_csv_files(files(spark, content))) == samples


def test_each_csv_file_uses_its_own_header(spark):
    logs_df = files(spark, "seq,ax\n1,2", "altitude,ax,seq\n9,NaN,3")
    assert drop_null_fields(
        decode_csv_files(logs_df, build_sample_schema(["altitude"]))
    ) == [
        {"seq": 1, "ax": 2.0},
        pytest.approx({"seq": 3, "ax": math.nan, "altitude": 9.0}, nan_ok=True),
    ]
