"""TSV scans against Python's csv module (header dialect) and a plain split
(positional dialect) on malformed lines."""

import csv

import pytest

from biograph.sources import tsv

# Made-up node files: header variants, quoting, short and long lines, blank
# lines, a repeated header and carriage returns.
FILES = {
    1: ["id\tname\tkind", "a\tb\tc", "a\t\tc", "a\tb\t", "a\tb", "a\tb\tc\td", "",
        "id\tname\tkind", 'a\t"x ""y"" z"\tc', 'a\t"x\ty"\tc', "a\t b \tc", 'a\t"q"r\tc',
        'x"y\tz\tw', '""\t"\t', "\tb\tc", "\t\t", '"ab"c\u0085d\tn\tk',
        'a\t"' + 'long ""name""\t' * 4000 + '"\tc'],
    2: ["kind\tid", "Gene\tG1", "Gene", "Compound\tC1\textra"],
    3: [line + "\r" for line in ["id\tname\tkind", "n1\tN1\tGene", "n2\tN2"]],
    4: ["name\tkind", "no\tid"],
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(f, i + 1, line) for f, ls in FILES.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "file_id bigint, line_no bigint, line string")


# Made-up edge files: reordered, repeated and incomplete headers.
EDGE_FILES = {
    1: ["source\tmetaedge\ttarget", "a\tx\tb", "a\tx", "a", "", "\t\t", 'a\t"x\t""y"\tb\tmore', "source\tmetaedge\ttarget"],
    2: ["target\tnote\tsource\tmetaedge", "b\tsome note\ta\tx", 'b\t"n"\t"a b"\tx\r', "b\tn\ta"],
    3: ["source\ttarget", "a\tb"],
    4: ['"metaedge"\tsource\ttarget\r', " x \ta\tb\r"],
}


def csv_expected(fields=("id", "name", "kind"), required=("id",), files=FILES):
    """Each line parsed on its own by the csv module, bound by line 1's names."""
    out = []
    for f, ls in files.items():
        clean = [ln[:-1] if ln.endswith("\r") else ln for ln in ls]
        parsed = [next(csv.reader([ln], delimiter="\t"), []) for ln in clean]
        header = parsed[0]
        if any(r not in header for r in required):
            continue
        for line_no, row in enumerate(parsed[1:], start=2):
            if not row:
                continue
            d = dict(zip(header, row))
            out.append((f, line_no, *[d.get(c) or "" for c in fields]))
    return sorted(out)


def test_header_dialect_matches_csv_module(lines):
    got = sorted(tuple(r) for r in tsv.scan_nodes_tsv(lines).collect())
    assert got == csv_expected()


def test_edge_headers_match_csv_module(spark):
    rows = [(f, i + 1, line) for f, ls in EDGE_FILES.items() for i, line in enumerate(ls)]
    lines = spark.createDataFrame(rows, "file_id bigint, line_no bigint, line string")
    names = ("source", "metaedge", "target")
    got = sorted(tuple(r) for r in tsv.scan_edges_tsv(lines).select("file_id", "line_no", *names).collect())
    assert got == csv_expected(names, names, EDGE_FILES) and {r[0] for r in got} == {1, 2, 4}
    rejected = tsv.header_rejections(lines, tsv.EDGE_FIELDS, tsv.EDGE_FIELDS).collect()
    assert [(r.file_id, r.missing) for r in rejected] == [(3, ["metaedge"])]


def test_header_without_id_is_rejected(lines):
    rejected = tsv.header_rejections(lines, tsv.NODE_FIELDS, ("id",)).collect()
    assert [(r.file_id, r.missing) for r in rejected] == [(4, ["id"])]


def test_files_are_read_in_splits_with_true_line_numbers(spark, tmp_path):
    expected = []
    (tmp_path / "below").mkdir()
    for name, n in (("a.tsv", 3000), ("below/b.tsv", 1), ("c.tsv", 400)):
        text = [f"{name} {i}" + " x\u0085" * (i % 50) + "\r" * (i % 2) for i in range(n)]
        (tmp_path / name).write_text("\n".join(text) + "\n", encoding="utf-8", newline="")
        expected += [(name, i, line) for i, line in enumerate(text, 1)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    try:
        read = tsv.read_lines(spark, str(tmp_path))
        assert spark.read.text(str(tmp_path / "a.tsv")).rdd.getNumPartitions() > 4
        got = [(r.file_id.split(f"{tmp_path.name}/")[1], r.line_no, r.line) for r in read.collect()]
        one = tsv.read_lines(spark, str(tmp_path / "c.tsv")).count()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(got) == sorted(expected)
    assert one == 400


def test_positional_dialects(lines):
    strict, loose = [], []
    for f, ls in FILES.items():
        clean = [ln[:-1] if ln.endswith("\r") else ln for ln in ls]
        for i, ln in enumerate(clean):
            if ln == clean[0]:
                continue
            parts = ln.split("\t")
            if len(parts) == 3:
                strict.append((f, i + 1, *parts))
            if len(parts) >= 3:
                loose.append((f, i + 1, *parts[:3]))
    assert sorted(tuple(r) for r in tsv.scan_edges_strict(lines).collect()) == sorted(strict)
    assert sorted(tuple(r) for r in tsv.scan_nodes_positional(lines).collect()) == sorted(loose)
