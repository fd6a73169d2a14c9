"""Test reading delimited files. All data, including the malformed lines, is synthetic."""

import itertools
import random

import pytest

from starmart.errors import SourceError
from starmart.etl.staging import extract, staging_spec
from starmart.sources.delimited import (
    LATIN_1,
    LINE_SCHEMA,
    UTF_8,
    read_valid_records,
    parse_headers,
    parse_data_lines,
)
from starmart.sources.files import read_lines
from starmart.sources.inference import infer_types
from starmart.sources.layouts import BALANCES, CATALOGUE
from tests.support import LOADED_AT, create_df, collect_sorted_tuples

HEADER = b"REGISTRO_OPERADORA;CD_PLANO;NM_PLANO"


@pytest.fixture
def catalogue_lines(spark, tmp_path):
    """Return a helper that writes catalogue files and reads them into a DataFrame of lines."""
    source_dir = tmp_path / "delivery"
    source_dir.mkdir()

    def write_and_read(files: dict[str, list[bytes]], charset: str | None = None):
        for name, lines in files.items():
            (source_dir / name).write_bytes(b"\n".join(lines))
        return read_lines(spark, str(source_dir), LOADED_AT, [CATALOGUE], charset)

    return write_and_read


def test_preserves_line_numbers_and_bytes_across_input_splits(
    catalogue_lines, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1500"})
    data_lines = (
        b"%d;\xe9;%s\r" % (n, b"x" * (n % 9)) if n % 7 else b"" for n in range(600)
    )
    content = [HEADER, *data_lines]
    files = {"produtos [a+b] 100%.csv": content, "produtos_2.csv": content[:50]}
    expected = [
        (name, n, line) for name in files for n, line in enumerate(files[name], start=1)
    ]
    assert (
        collect_sorted_tuples(
            catalogue_lines(files), "file_name", "line_no", "line_bytes"
        )
        == expected
    )


def test_detects_charset_and_header_per_file(catalogue_lines):
    lines_df = catalogue_lines(
        {
            "produtos_a.csv": [HEADER, "1;001;Saúde".encode(LATIN_1)],
            "produtos_b.csv": [
                b'\xef\xbb\xbf"Nm Plano";Extra;Cd.Plano;Registro/Operadora\r',
                '"Ágil; ""Top""";x;002;2\r'.encode(UTF_8),
                b'a "b"" c;;"";3',
            ],
        }
    )
    records_df = read_valid_records(lines_df, parse_headers(lines_df), CATALOGUE)
    assert collect_sorted_tuples(
        records_df, "registro_operadora", "cd_plano", "nm_plano", "situacao_plano"
    ) == [
        ("1", "001", "Saúde", None),
        ("2", "002", 'Ágil; "Top"', None),
        ("3", None, 'a "b"" c', None),
    ]


def test_reads_long_quoted_lines_without_truncation(catalogue_lines):
    lines_df = catalogue_lines(
        {"produtos.csv": [HEADER, b'1;A;"' + b'x"";' * 100_000 + b'"']}
    )
    (record,) = read_valid_records(
        lines_df, parse_headers(lines_df), CATALOGUE
    ).collect()
    assert record.nm_plano == 'x";' * 100_000


def test_each_data_line_is_staged_or_quarantined_exactly_once(
    catalogue_lines, warehouse
):
    malformed_lines = {
        b"1;A": "too_few_fields",
        b"1;A;b;c": "too_many_fields",
        b'1;A;"open': "quoting",
        b'1;"A"x;b': "quoting",
        b"1;A;\xff": "encoding",
    }
    files = {
        "produtos_a.csv": [HEADER, b"1;A;b", b"", b"1;A;b", *malformed_lines],
        "produtos_b.csv": [b"CD_PLANO", b"A"],
        "produtos_c.csv": [],
    }
    lines_df = catalogue_lines(files, UTF_8)
    extract(warehouse, lines_df, [CATALOGUE])
    report_df = extract(warehouse, lines_df, [CATALOGUE])

    assert collect_sorted_tuples(
        report_df, "file_name", "header_ok", "data_lines", "staged_rows"
    ) == [
        ("produtos_a.csv", True, 7, 2),
        ("produtos_b.csv", False, 1, 0),
        ("produtos_c.csv", False, 0, 0),
    ]
    staging_table = warehouse.table(staging_spec(CATALOGUE))
    assert collect_sorted_tuples(staging_table.read(), "line_no") == [(2,), (4,)]
    assert dict(
        collect_sorted_tuples(staging_table.quarantined(), "line_bytes", "reason")
    ) == malformed_lines | {b"A": "header"}


def test_missing_source_fails_extraction(spark, tmp_path, catalogue_lines, warehouse):
    lines_df = catalogue_lines({"produtos.csv": [HEADER]})
    with pytest.raises(SourceError, match="financeiro"):
        extract(warehouse, lines_df, [CATALOGUE, BALANCES])
    with pytest.raises(SourceError, match="operadoras"):
        read_lines(spark, str(tmp_path / "delivery"), LOADED_AT)


def test_ignores_archives_and_rejects_ambiguous_file_names(catalogue_lines):
    lines_df = catalogue_lines({"produtos.csv": [HEADER], "produtos.zip": [b"PK"]})
    assert collect_sorted_tuples(lines_df, "file_name") == [("produtos.csv",)]
    with pytest.raises(SourceError, match="produtos_operadoras.csv is ambiguous"):
        catalogue_lines({"produtos_operadoras.csv": [HEADER]})


def test_reads_only_specified_files_without_duplicates(spark, tmp_path):
    def read_files(*file_specs):
        return read_lines(
            spark, str(tmp_path), LOADED_AT, [CATALOGUE], UTF_8, file_specs
        )

    for name in ("produtos.csv", "produtos_operadoras.dat"):
        (tmp_path / name).write_bytes(HEADER)
    catalogue_file = (CATALOGUE, "produtos_operadoras.dat")
    assert collect_sorted_tuples(
        read_files(catalogue_file, catalogue_file), "file_name", "line_no"
    ) == [("produtos_operadoras.dat", 1)]
    with pytest.raises(SourceError, match="ambiguous"):
        read_files(catalogue_file, (BALANCES, "produtos_operadoras.dat"))
    with pytest.raises(SourceError, match="no file absent.csv"):
        read_files(catalogue_file, (CATALOGUE, "absent.csv"))


def test_validates_header_after_column_mapping(catalogue_lines):
    aliased_header = b"Registro_ANS;CD_Produto"
    duplicate_col_header = HEADER + b";CD_Produto"
    headers = {"produtos_1.csv": aliased_header, "produtos_2.csv": duplicate_col_header}
    lines_df = catalogue_lines({name: [header] for name, header in headers.items()})
    header_map = {
        CATALOGUE: {"Registro_ANS": "registro_operadora", "cd_produto": "CD_PLANO"}
    }
    assert collect_sorted_tuples(
        parse_headers(lines_df, header_map), "file_name", "header_fault"
    ) == [
        ("produtos_1.csv", None),
        ("produtos_2.csv", "header repeats a column"),
    ]


def test_infers_types_from_sample_and_counts_cast_errors_in_full_file(catalogue_lines):
    header = b"REGISTRO_OPERADORA;CD_PLANO;DAY;LATE"
    sample_lines = [b"007;1;2024-02-29;", b"not a record", b"0;1.5;;"]
    remaining_lines = [b"x;x;2023-02-29;1", b"08;2;2023-01-01;2"]
    lines_df = catalogue_lines(
        {"produtos.csv": [header, *sample_lines, *remaining_lines]}
    )
    assert collect_sorted_tuples(
        infer_types(lines_df, parse_headers(lines_df), sample=2).drop("file_name")
    ) == [
        ("cd_plano", "double", 4, 1, 0),
        ("day", "date", 3, 1, 0),
        ("late", "string", 2, 0, 0),
        ("registro_operadora", "bigint", 4, 1, 2),
    ]


@pytest.mark.parametrize("sample", [1, 2, 57, 100, 101])
def test_sample_cutoff_is_exact_across_blocks_and_line_number_gaps(spark, sample):
    line_numbers_by_file = {
        "sparse": sorted(random.Random(3).sample(range(2, 200_000), 100)),
        "dense": range(16_350, 16_410),
        "one": [5],
    }
    lines, expected = [], []
    for name, line_numbers in line_numbers_by_file.items():
        content = {1: b"REGISTRO_OPERADORA;CD_PLANO"}
        # Put a non-numeric value in column 1 of the last sampled record and column 2 of the next.
        for position, line_no in enumerate(line_numbers, start=1):
            content[line_no] = {sample: b"x;1", sample + 1: b"1;x"}.get(
                position, b"1;1"
            )
        lines += [
            (name, CATALOGUE.name, UTF_8, LOADED_AT, *line) for line in content.items()
        ]
        expected += [
            (
                name,
                "registro_operadora",
                "string" if len(line_numbers) >= sample else "bigint",
                0,
            ),
            (name, "cd_plano", "bigint", int(len(line_numbers) > sample)),
        ]
    lines_df = create_df(spark, lines, LINE_SCHEMA)
    inferred_df = infer_types(lines_df, parse_headers(lines_df), sample)
    assert collect_sorted_tuples(
        inferred_df, "file_name", "column_name", "inferred_type", "misfits"
    ) == sorted(expected)


def test_field_splitting_matches_reference_parser(spark):
    def parse_line(line):
        fields, remaining = [], line + ";"
        while remaining:
            if remaining[0] != '"':
                field, _, remaining = remaining.partition(";")
            else:
                field, pos = "", 1
                while remaining[pos : pos + 2] != '";':
                    if pos == len(remaining) or (
                        remaining[pos] == '"' and remaining[pos + 1] != '"'
                    ):
                        return None
                    field = field + remaining[pos]
                    pos = pos + 1 + (remaining[pos] == '"')
                remaining = remaining[pos + 2 :]
            fields.append(field)
        return fields

    texts = [
        "".join(chars)
        for n in range(1, 9)
        for chars in itertools.product('a;"', repeat=n)
    ]
    lines = [
        ("f", CATALOGUE.name, UTF_8, LOADED_AT, n, t.encode())
        for n, t in enumerate(texts, 2)
    ]
    lines_df = create_df(spark, lines, LINE_SCHEMA)
    actual = collect_sorted_tuples(
        parse_data_lines(lines_df, parse_headers(lines_df)), "line_no", "fields"
    )
    assert [fields for _, fields in actual] == [parse_line(text) for text in texts]
