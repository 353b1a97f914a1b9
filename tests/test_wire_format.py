import datetime
import json
import random
from decimal import Decimal

import pytest

from rowferry.functions.convert import convert_token
from rowferry.functions.render import to_plain_text
from rowferry.functions.sql import literal
from rowferry.model import resolve_type
from rowferry.operators.lines import with_parsed_fields
from rowferry.plans.pulls import ndjson_round_trip
from rowferry.sources.ndjson import to_json_lines, read_lines, read_rows
from tests.model.wire import comparable, parse_object
from tests.small_tables import ITEM, create_lines_df
from tests.support import create_df, collect_sorted_tuples

EVENING_TIMESTAMP = datetime.datetime(2024, 3, 5, 23, 30, 15)

# Type name -> expected value -> JSON inputs. Invalid inputs are listed under None.
CONVERSION_CASES = {
    "integer": {
        31: [
            "31",
            '"31"',
            '"+31"',
            '"0x1F"',
            '"0X1f"',
            '"#1F"',
            '"037"',
            '"0x' + "0" * 30 + '1f"',
        ],
        -16: ['"-0x10"', '"-020"', '"-#10"'],
        0: ['"0"', '"00"', "-0", '"-0"', '"0x0"'],
        None: [
            '"08"',
            '" 7"',
            '"7\\n"',
            "1.0",
            "1e1",
            '""',
            '"0x"',
            '"0x-1"',
            '"+-1"',
            '"٣"',
            "true",
            "[1]",
            "2147483648",
        ],
    },
    "smallint": {32767: ['"0x7FFF"'], -32768: ['"-0100000"'], None: ['"0x8000"']},
    "bigint": {
        -(2**63): ['"-0x8000000000000000"', '"-01000000000000000000000"'],
        2**53 + 1: ["9007199254740993"],
        None: [
            '"0x8000000000000000"',
            '"0xFFFFFFFFFFFFFFFF"',
            '"0xFFFFFFFFFFFFFFFFF"',
            '"02000000000000000000000"',
        ],
    },
    "timestamp": {
        EVENING_TIMESTAMP: [
            f'"2024-03-05T23:30:15{zone}"'
            for zone in ("", "Z", "-05:00", "+01:00[Europe/Paris]", ".0+99:99")
        ],
        EVENING_TIMESTAMP.replace(second=0): ['"2024-03-05T23:30Z"'],
        EVENING_TIMESTAMP.replace(microsecond=999999): [
            '"2024-03-05T23:30:15.999999999"'
        ],
        None: [
            *[
                '"2024-03-05"',
                '"2024-03-05 23:30:15"',
                '"2024-02-30T00:00:00"',
                '"0000-01-01T00:00"',
                "1709681415",
            ],
            *[
                f'"2024-03-05T{time}"'
                for time in (
                    "24:00",
                    "23:30:60",
                    "23:30.5",
                    "23:30:15.1234567890",
                    "23:30[UTC]",
                )
            ],
        ],
    },
    "date": {
        EVENING_TIMESTAMP.date(): [
            '"2024-03-05"',
            '"2024-03-05T23:30:15.000+02:00"',
            '"2024-03-05T23:30:15-05:00"',
        ],
        None: [
            '"2023-02-29"',
            '"2024-3-5"',
            '"2024-03-05T"',
            '"2024-03-05T25:00"',
            '"2024-03-05Z"',
            '""',
            "20240305",
        ],
    },
    "decimal(10,2)": {
        Decimal("2.35"): ["2.345", "235e-2", "2.354" + "9" * 60],
        Decimal("-2.35"): ["-2.345"],
        Decimal(0): ["0e99", "1e-999999999"],
        None: ['"2.50"', "99999999.995", "1e999999999", "true"],
    },
    "real": {
        1.0000001192092896: ["1.00000005960464477539062501"],
        "NaN": ['"NaN"'],
        None: ['"nan"', '"1.5"', "false"],
    },
    "boolean": {True: ["true"], False: ["false"], None: ['"true"', '"true:"', "1"]},
    "varchar": {
        'é"\\\n🎞': ['"\\u00e9\\"\\\\\\n\\ud83c\\udf9e"'],
        "1:": ['"1:"'],
        None: ["1", "true", '["a"]', "{}"],
    },
    "varbinary": {
        b"\x01\x02": ['"AQI="'],
        b"": ['""'],
        None: ['"AQI"', '"AQ I="', '"A-_="', '"AQI=\\n"', "1234"],
    },
    "integer[]": {
        (1, None, 16): ['[1, null, "0x10"]'],
        (): ["[]"],
        None: ['[1, "x"]', "[[1]]", '"[1]"', "1"],
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("type_name", CONVERSION_CASES)
def test_converts_json_values_to_target_type(spark, configure, type_name, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = {
        f'{{"v": {text}}}': value
        for value, texts in CONVERSION_CASES[type_name].items()
        for text in texts
    }
    converted_df = with_parsed_fields(create_lines_df(spark, expected)).selectExpr(
        "line_text", convert_token("fields['v']", resolve_type(type_name)[1])
    )
    assert dict(collect_sorted_tuples(converted_df)) == expected


def test_parser_matches_strict_json_reference_on_fuzzed_input(spark):
    # Deliberately corrupted lines: each is a valid object with a few random edits.
    rng = random.Random(5)
    fragments = [
        *"{}[]\",:\\ \t\n\x0b'-+.e01",
        "null",
        "true",
        '"a"',
        "é",
        ',{"":"end"}]',
        "\\u00",
        "//",
    ]
    texts = []
    for _ in range(20_000):
        text = rng.choice(
            [
                '{"a":1,"b":"x\\"y","a":null}',
                '{"k": [1.5e3, {"z": false}, "s"], "": -0}',
                "{}",
            ]
        )
        for _ in range(rng.randrange(4)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice([*fragments, "", ""])
                + text[offset + rng.randrange(2) :]
            )
        texts.append(text)
    null_keys_expr = "sort_array(map_keys(map_filter(fields, (name, token) -> token IS NULL))) AS nulled"
    parsed_df = with_parsed_fields(create_lines_df(spark, texts)).selectExpr(
        "line_text", "sort_array(map_keys(fields))", null_keys_expr
    )
    for text, keys, null_keys in collect_sorted_tuples(parsed_df):
        fields = parse_object(text)
        expected = (
            (None, None)
            if fields is None
            else (
                sorted(fields),
                sorted(name for name in fields if fields[name] is None),
            )
        )
        assert (keys, null_keys) == comparable(expected), text


def test_parses_long_lines_without_truncation(spark):
    text = 'a\\"\n' * 500_000
    lines_df = create_lines_df(
        spark, [json.dumps({"v": text, "w": [None, 1] * 50_000})]
    )
    select_exprs = [
        convert_token(f"fields['{name}']", resolve_type(type_name)[1]) + f" AS {name}"
        for name, type_name in (("v", "varchar"), ("w", "integer[]"))
    ]
    assert collect_sorted_tuples(
        with_parsed_fields(lines_df).selectExpr(*select_exprs)
    ) == [(text, (None, 1) * 50_000)]


def test_literal_escapes_quotes_backslashes_and_variables(spark):
    text = "it's \\ ${env:HOME} \\u0041 \n"
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text


def test_json_and_plain_text_serialization(spark):
    schema = "i bigint, d decimal(38,9), b boolean, day date, at timestamp_ntz, bytes binary, `a.b` string"
    dst_gap_timestamp = datetime.datetime(2024, 3, 10, 2, 30)
    df = create_df(
        spark,
        [
            (
                2**63 - 1,
                Decimal(0),
                True,
                datetime.date(1, 2, 3),
                dst_gap_timestamp,
                b"\x01\x02",
                None,
            )
        ],
        schema,
    )
    assert to_json_lines(df).first().value == (
        '{"i":9223372036854775807,"d":0.000000000,"b":true,"day":"0001-02-03",'
        '"at":"2024-03-10T02:30:00.000000","bytes":"AQI=","a.b":null}'
    )
    plain_text_df = df.selectExpr(
        *(to_plain_text(name, df.schema[name].dataType) for name in ("d", "at"))
    )
    assert tuple(plain_text_df.first()) == ("0.000000000", "2024-03-10T02:30:00.000000")


def test_malformed_file_raises_instead_of_returning_nulls(spark, tmp_path):
    (tmp_path / "rows.json").write_text('{"id":1}\n{"id":\n')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_rows(spark, str(tmp_path), ITEM.schema).collect()


@pytest.mark.parametrize("across_files", [False, True])
def test_preserves_line_order_across_file_splits(
    spark, configure, tmp_path, across_files
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    files = {
        name: [
            "" if n % 7 == 0 else f"{name}{n}" * (n % 5 + 1) for n in range(line_count)
        ]
        for name, line_count in (("a", 90), ("b", 400), ("c", 1))
    }
    expected = []
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
        expected += [
            (name, line_no, line)
            for line_no, line in enumerate(lines, 1 + len(expected) * across_files)
        ]
    lines = read_lines(spark, str(tmp_path), across_files)
    assert (
        collect_sorted_tuples(
            lines.selectExpr("right(file_path, 1)", "line_no", "line_text")
        )
        == expected
    )
