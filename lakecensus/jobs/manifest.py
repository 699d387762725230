"""Job manifest: the datasets to inventory, the keywords to match and the report output path."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum
from typing import Any, Literal, TypeVar

from pyspark.sql import SparkSession

from lakecensus.functions.keywords import DEFAULT_KEYWORDS, Keywords
from lakecensus.operators.inventory import Labels, Mode
from lakecensus.sources import files
from lakecensus.sources.datasets import FILE_TYPES

try:
    import yaml
except ImportError:
    yaml = None

ALL_ROWS = "all"
# Most datasets are too small to saturate a cluster, so scan several concurrently.
CONCURRENT_SCANS = 8
_KEYWORD_KEYS = ("prfxSet", "sfxSet", "parAttSet")
_Choice = TypeVar("_Choice", bound=Enum)


class ManifestError(ValueError):
    """Raised when a manifest cannot be parsed or fails validation."""


class RowOrder(str, Enum):
    """Ordering used to select the first rows of a dataset."""

    FIRST_COLUMN = "firstColumn"
    """Ascending by the first column: deterministic and independent of the file layout."""

    SCAN = "scan"
    """File scan order: cheapest, but samples depend on the file layout."""


@dataclass(frozen=True)
class Dataset:
    """One manifest entry. Set ``location`` to read from a path other than the one reported."""

    file_type: str
    labels: Labels
    budget: int | Literal["all"] | None = None
    location: str | None = None
    merge_schemas: bool = True

    @property
    def path(self) -> str | None:
        """The file or directory to read."""
        return self.location or self.labels.modelled_path

    @property
    def has_valid_budget(self) -> bool:
        """Whether the row budget is ``all`` or a non-negative integer."""
        return self.budget == ALL_ROWS or (
            isinstance(self.budget, int) and self.budget >= 0
        )

    @classmethod
    def from_dict(cls, entry: Mapping[str, Any]) -> Dataset:
        """Parse one entry of the manifest's ``files`` list."""
        if not isinstance(entry, Mapping):
            raise ManifestError(f"each item of files must be a mapping, not {entry!r}")
        return cls(
            file_type=_get_string(entry, "fileType"),
            labels=Labels(
                satellite_table=_get_string(entry, "satelliteTable"),
                message_type=_get_string(entry, "messageType"),
                modelled_path=_get_string(entry, "modelledPath"),
                source_system=_get_string(entry, "sourceSystem"),
            ),
            budget=_get_row_budget(entry, "recordsToscan"),
            location=_get_string(entry, "location"),
            merge_schemas=_get_bool(entry, "mergeSchema", default=True),
        )

    def to_dict(self) -> dict[str, Any]:
        """Serialize the entry to a dict in the manifest file format."""
        return {
            "fileType": self.file_type,
            "modelledPath": self.labels.modelled_path,
            "satelliteTable": self.labels.satellite_table,
            "messageType": self.labels.message_type,
            "sourceSystem": self.labels.source_system,
            "recordsToscan": self.budget,
            "location": self.location,
            "mergeSchema": self.merge_schemas,
        }


@dataclass(frozen=True)
class Manifest:
    """Report job configuration, validated on construction before any dataset is opened."""

    datasets: tuple[Dataset, ...]
    output_path: str
    delimiter: str = ","
    keywords: Keywords = DEFAULT_KEYWORDS
    mode: Mode = Mode.FIRST_VALUE
    row_order: RowOrder = RowOrder.FIRST_COLUMN
    progress_path: str | None = None
    mask_samples: bool = False
    concurrent_scans: int = CONCURRENT_SCANS

    def __post_init__(self) -> None:
        if not (self.output_path or "").strip():
            raise ManifestError("outputPath is required")
        if self.concurrent_scans < 1:
            raise ManifestError("concurrentScans must be at least 1")
        for position, dataset in enumerate(self.datasets, start=1):
            if dataset.file_type not in FILE_TYPES:
                raise ManifestError(
                    f"entry {position} has fileType {dataset.file_type!r}; use one of {FILE_TYPES}"
                )
        output_prefix = self.output_path.rstrip("/") + "/"
        for path in (self.progress_path, *(dataset.path for dataset in self.datasets)):
            if path and f"{path}/".startswith(output_prefix):
                raise ManifestError(
                    f"{path} lies in outputPath, which every run replaces"
                )

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> Manifest:
        """Parse a manifest. Default keywords apply only if all three keyword lists are absent."""
        if not isinstance(settings, Mapping) or not isinstance(
            settings.get("files"), list
        ):
            raise ManifestError("a manifest must be a mapping with a list of files")
        keywords = DEFAULT_KEYWORDS
        if any(key in settings for key in _KEYWORD_KEYS):
            keywords = Keywords.parse(
                *(_get_string(settings, key) for key in _KEYWORD_KEYS)
            )
        return cls(
            datasets=tuple(Dataset.from_dict(entry) for entry in settings["files"]),
            output_path=_get_string(settings, "outputPath"),
            delimiter=_get_string(settings, "delimiter") or ",",
            keywords=keywords,
            mode=_get_choice(settings, "mode", Mode.FIRST_VALUE),
            row_order=_get_choice(settings, "rowOrder", RowOrder.FIRST_COLUMN),
            progress_path=_get_string(settings, "progressPath"),
            mask_samples=_get_bool(settings, "maskSamples", default=False),
            concurrent_scans=_get_int(
                settings, "concurrentScans", default=CONCURRENT_SCANS
            ),
        )

    def to_dict(self) -> dict[str, Any]:
        """Serialize the manifest to a dict in the manifest file format."""
        keyword_lists = (
            ",".join(keywords) for keywords in self.keywords.by_kind().values()
        )
        return {
            "files": [dataset.to_dict() for dataset in self.datasets],
            "outputPath": self.output_path,
            "delimiter": self.delimiter,
            **dict(zip(_KEYWORD_KEYS, keyword_lists)),
            "mode": self.mode.value,
            "rowOrder": self.row_order.value,
            "progressPath": self.progress_path,
            "maskSamples": self.mask_samples,
            "concurrentScans": self.concurrent_scans,
        }


def parse_manifest(text: str) -> Manifest:
    """Parse a manifest from YAML. Without PyYAML, only the JSON subset of YAML is supported."""
    try:
        settings = json.loads(text)
    except json.JSONDecodeError:
        settings = _parse_yaml(text)
    return Manifest.from_dict(settings)


def load_manifest(spark: SparkSession, path: str) -> Manifest:
    """Read a manifest file from any file system that Spark can access."""
    return parse_manifest(files.read_text(spark, path))


def save_manifest(spark: SparkSession, manifest: Manifest, path: str) -> None:
    """Write a new manifest file that ``load_manifest`` and the CLI can read."""
    settings = manifest.to_dict()
    text = (
        yaml.safe_dump(settings, sort_keys=False)
        if yaml
        else json.dumps(settings, indent=2)
    )
    files.create_text(spark, path, text)


def _parse_yaml(text: str) -> Any:
    if yaml is None:
        raise ManifestError("install PyYAML, or write the manifest as JSON")

    class StringLoader(yaml.SafeLoader):
        """YAML loader that preserves scalars such as ``NO``, ``007`` and ``1.10`` as strings."""

    for tag in ("bool", "int", "float", "timestamp", "value"):
        StringLoader.add_constructor(
            f"tag:yaml.org,2002:{tag}", StringLoader.construct_scalar
        )
    try:
        return yaml.load(text, StringLoader)
    except yaml.YAMLError as error:
        raise ManifestError(f"the manifest is not valid YAML: {error}") from error


def _get_string(settings: Mapping[str, Any], key: str) -> str | None:
    value = settings.get(key)
    if isinstance(value, (list, Mapping)):
        raise ManifestError(f"{key} must be a single value, not {value!r}")
    return None if value is None else str(value)


def _get_row_budget(settings: Mapping[str, Any], key: str) -> int | str | None:
    text = _get_string(settings, key)
    if text in (None, ALL_ROWS):
        return text
    try:
        return int(text)
    except ValueError:
        raise ManifestError(
            f"{key} must be a whole number or {ALL_ROWS!r}, not {text!r}"
        ) from None


def _get_int(settings: Mapping[str, Any], key: str, default: int) -> int:
    text = _get_string(settings, key) or str(default)
    if not text.isdecimal():
        raise ManifestError(f"{key} must be a whole number, not {text!r}")
    return int(text)


def _get_bool(settings: Mapping[str, Any], key: str, default: bool) -> bool:
    text = (_get_string(settings, key) or str(default)).lower()
    if text not in ("true", "false"):
        raise ManifestError(f"{key} must be true or false, not {text!r}")
    return text == "true"


def _get_choice(settings: Mapping[str, Any], key: str, default: _Choice) -> _Choice:
    choices = {choice.value: choice for choice in type(default)}
    text = _get_string(settings, key) or default.value
    if text not in choices:
        raise ManifestError(f"{key} must be one of {tuple(choices)}, not {text!r}")
    return choices[text]
