"""The dated history of patient records, fed by each day's full export."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from carelake.operators.history import HistoryTable
from carelake.plans.conform import conform_patient_records
from carelake.sources.warehouse import ParquetWarehouse


def patient_history(warehouse: ParquetWarehouse, name: str = "presentation_layer.patient_history") -> HistoryTable:
    """The history of conformed patient records in a warehouse."""
    return HistoryTable(warehouse, name, "patient_id")


def load_patient_export(history: HistoryTable, patients: DataFrame, export_date: date) -> None:
    """Apply one day's raw patient export: new, changed, vanished and returning patients."""
    history.load(conform_patient_records(patients), export_date)
