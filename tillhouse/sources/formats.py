"""Supported file formats for table imports and exports."""

from __future__ import annotations

from enum import StrEnum


class FileFormat(StrEnum):
    CSV = "CSV"
    XLSX = "XLSX"

    @classmethod
    def parse(cls, text: str) -> FileFormat:
        """Parse a format name, ignoring case and surrounding whitespace, or raise ``ValueError``."""
        name = text.strip().upper()
        if name not in cls.__members__:
            raise ValueError(f"unknown file format {text!r}; use CSV or XLSX")
        return cls[name]
