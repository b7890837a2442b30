"""Builder for small test datasets of any feed. Names are synthetic, with a letter per patient."""

from collections import defaultdict
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rxtally.catalog import catalog
from tests.support.tables import DEFAULT_LANDED_AT, make_manifest, write_tables

ATTENDED, ABSENT = "Явка", "Неявка"
CANCELLED = "Запись отменена"
MOVED = "Запись перенесена"


class ClinicBuilder:
    """Buffers rows in read order and runs queries on them. Patient `А` is named `А И О`."""

    def __init__(self, spark: SparkSession, data_dir: Path) -> None:
        self._spark, self._folder = spark, data_dir
        self._new_rows: dict[str, list[dict]] = defaultdict(list)
        self._count = 0

    def add(self, table: str, **columns: object) -> None:
        """Add a row to `table`. `src_row` and the IDs default to a global 1-based row counter."""
        self._count += 1
        ids = dict.fromkeys(
            ["src_row", "correction_id", "file_id", "cabinet_id"], self._count
        )
        defaults = {
            "src_seq": 1,
            "landed_at": DEFAULT_LANDED_AT,
            "department": "Север",
            "unit": "ОСП 1",
        }
        self._new_rows[table].append({**ids, **defaults, "cabinet": "101", **columns})

    def book(
        self, patient: str, slot: str, status: str | None = ATTENDED, **columns: object
    ) -> None:
        """Add a booking."""
        self.add(
            "booking_rows",
            patient_raw=f"1 {patient} И О",
            slot_raw=slot,
            status=status,
            **columns,
        )

    def correct(
        self, patient: str, slot: str, status: str | None, changed_at: datetime
    ) -> None:
        """Add a correction for a booking in the default cabinet."""
        booking = {"patient_raw": f"1 {patient} И О", "slot_raw": slot}
        self.add("booking_corrections", **booking, status=status, changed_at=changed_at)

    def prescribe(self, patient: str, *days: str, **columns: object) -> None:
        """Add one prescription line for each day."""
        for day in days:
            self.add(
                "register_rows", patient_raw=f"{patient} И О", issued_raw=day, **columns
            )

    def visits(
        self, day: str, compliant: int, bypassed: int, **columns: object
    ) -> None:
        """Add visits by new patients: `compliant` with a booking and `bypassed` without one."""
        for i in range(compliant + bypassed):
            patient = f"П{self._count}"
            self.prescribe(patient, day, **columns)
            if i < compliant:
                self.book(patient, day)

    def list_units(self, **departments: list[str]) -> None:
        """Add an organisation manifest listing each department's units."""
        self.add(
            "org_manifest", manifest_id=1, document=make_manifest(departments.items())
        )

    def run(self, query: str, **options: object) -> DataFrame:
        """Flush the rows added since the last run, then run `query` on all rows written so far."""
        data_dir = write_tables(self._folder, **self._new_rows)
        self._new_rows.clear()
        return catalog()[query](self._spark, data_dir, **options)
