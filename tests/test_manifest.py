"""Tests for manifest parsing and validation."""

import json

import pytest

from lakecensus import (
    ALL_ROWS,
    DEFAULT_KEYWORDS,
    Dataset,
    Keywords,
    Labels,
    Manifest,
    Mode,
)
from lakecensus.jobs import manifest as manifests
from lakecensus.jobs.manifest import (
    ManifestError,
    load_manifest,
    parse_manifest,
    save_manifest,
)


def test_parses_yaml_manifest():
    manifest = parse_manifest("""
        files:
          - fileType : avro
            modelledPath : /lake/holds
            satelliteTable: 007
            messageType:
            sourceSystem: NO
            recordsToscan: 100
          - {fileType: parquet, modelledPath: /lake/members, recordsToscan: all}
        outputPath: /reports/fields
        delimiter: ";"
        prfxSet: first, Last
        sfxSet: nam
        """)
    assert manifest == Manifest(
        datasets=(
            Dataset("avro", Labels("007", None, "/lake/holds", "NO"), 100),
            Dataset("parquet", Labels(modelled_path="/lake/members"), ALL_ROWS),
        ),
        output_path="/reports/fields",
        delimiter=";",
        keywords=Keywords(("first", "last"), ("nam",), ()),
    )


def test_defaults():
    manifest = parse_manifest("{files: [], outputPath: /out}")
    assert (manifest.delimiter, manifest.keywords) == (",", DEFAULT_KEYWORDS)


def test_manifest_save_load_round_trip(spark, tmp_path):
    labels = Labels('a, "b"', "null", "1.10", " é ")
    dataset = Dataset("avro", labels, 0, "/x", merge_schemas=False)
    manifest = Manifest(
        (dataset,), "/out", "\t", Keywords(), Mode.FULL, progress_path="/progress"
    )
    save_manifest(spark, manifest, path := str(tmp_path / "manifest.yaml"))
    assert load_manifest(spark, path) == manifest


def test_parses_json_without_pyyaml(monkeypatch):
    monkeypatch.setattr(manifests, "yaml", None)
    assert (
        parse_manifest(json.dumps({"files": [], "outputPath": "/out"})).output_path
        == "/out"
    )
    with pytest.raises(ManifestError, match="PyYAML"):
        parse_manifest("files: []")


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("", "list of files"),
        ("files: [", "not valid YAML"),
        ("files: []", "outputPath is required"),
        ("{files: [x], outputPath: /out}", "must be a mapping"),
        ("{files: [{fileType: Parquet}], outputPath: /out}", "fileType 'Parquet'"),
        ("{files: [{modelledPath: /x}], outputPath: /out}", "fileType None"),
        (
            "{files: [{fileType: avro, recordsToscan: ten}], outputPath: /out}",
            "whole number",
        ),
        ("{files: [], outputPath: /out, mode: deep}", "mode must be"),
        ("{files: [], outputPath: /out, prfxSet: [a]}", "single value"),
        (
            "{files: [{fileType: avro, modelledPath: /lake/x}], outputPath: /lake/}",
            "replaces",
        ),
        ("{files: [], outputPath: /out, progressPath: /out}", "replaces"),
    ],
)
def test_rejects_invalid_manifest(text, complaint):
    with pytest.raises(ManifestError, match=complaint):
        parse_manifest(text)
