"""Tests for JSON schema drift and XML ingestion. All records are synthetic, including the malformed ones."""

from datetime import date

import pytest

from tallyflow.jobs.intake.formats import (
    report_schema_drift,
    load_register_xml,
    read_history_with_schema_drift,
)
from tests.support import assert_rows_equal, work_of, write_text

# Maps each raw JSON total to its expected (JSON type, text value, numeric value).
TOTAL_CASES = {
    '"12"': ("string", "12", None),
    '""': ("string", "", None),
    '"{\\"valor\\":1}"': ("string", '{"valor":1}', None),
    str(2**63 - 1): ("integer", None, 2**63 - 1),
    str(2**63): ("integer", None, None),
    "12.0": ("number", None, None),
    "[1]": ("array", None, None),
    "true": ("boolean", None, None),
    "null": (None, None, None),
    "{}": ("object", None, None),
    '{"texto":"1.234","valor":1234}': ("object", "1.234", 1234),
    '{"texto":7,"valor":"7"}': ("object", None, None),
}


def test_value_types_are_preserved_without_schema_inference_scan(spark, tmp_path):
    for year, total in enumerate(TOTAL_CASES):
        write_text(
            tmp_path / f"yr={year}" / "load.json",
            f'{{"provincia":"P","total":{total}}}\n',
        )
    with work_of(spark) as metrics:
        history_df = read_history_with_schema_drift(spark, str(tmp_path))
        assert_rows_equal(
            history_df,
            [
                (year, "P", None, None, *parsed)
                for year, parsed in enumerate(TOTAL_CASES.values())
            ],
        )
    assert metrics.rows_read == len(TOTAL_CASES)
    expected_types = [
        (year, "total", parsed[0], 1)
        for year, parsed in enumerate(TOTAL_CASES.values())
        if parsed[0]
    ]
    assert_rows_equal(
        report_schema_drift(spark, str(tmp_path)).where("field != 'provincia'"),
        expected_types,
    )


def test_empty_history_returns_no_rows_and_malformed_json_raises(spark, tmp_path):
    assert read_history_with_schema_drift(spark, str(tmp_path)).count() == 0
    write_text(tmp_path / "yr=1" / "load.json", '{"total":\n')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_history_with_schema_drift(spark, str(tmp_path)).collect()


def test_xml_entries_are_parsed_into_typed_nested_rows(spark, tmp_path):
    entries = """
        <entry>
            <muni_id>1</muni_id><edition>2025</edition><municipio> A &amp; <![CDATA[<B>]]> </municipio>
            <founded_on>1500-02-28</founded_on><centre><x_km>1.5</x_km><altitude_m>-3</altitude_m></centre>
            <postal_codes>00002</postal_codes><postal_codes>00001</postal_codes><postal_codes>00002</postal_codes>
        </entry>
        <entry><edition>2025</edition><muni_id>2</muni_id><provincia>01</provincia></entry>
    """
    write_text(tmp_path / "files" / "register.xml", f"<register>{entries}</register>")
    expected = [
        (
            1,
            2025,
            None,
            " A & <B> ",
            None,
            date(1500, 2, 28),
            (1.5, None, -3),
            ["00002", "00001", "00002"],
        ),
        (2, 2025, "01", *[None] * 5),
    ]
    for _ in range(2):
        assert_rows_equal(
            load_register_xml(spark, str(tmp_path / "files"), str(tmp_path)), expected
        )
    write_text(
        tmp_path / "files" / "wrong.xml",
        "<register><entry><muni_id>three</muni_id></entry></register>",
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        load_register_xml(spark, str(tmp_path / "files"), str(tmp_path))
