"""User-facing report messages in Italian. A message is null if any of its values is null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plenaria.functions.logic import all_not_null

# Report users expect this wording. Each template has one %s placeholder per value.
REGISTERED_TEMPLATE = (
    "Il partecipante %s risulta registrato alla conferenza %s nella data %s"
)
NOT_REGISTERED_TEMPLATE = (
    "Il partecipante %s non risulta registrato alla conferenza %s nella data %s"
)
ATTENDANCE_TEMPLATE = (
    "Il numero totale di partecipanti registrati alla conferenza %s è: %s"
)
COMMITTEE_SIZE_TEMPLATE = "Il comitato con codice %s ha %s organizzatore/i."


def message(template: str, *columns: str) -> Column:
    """Format ``template`` with the given columns, rendering numbers in plain decimal and dates as ``yyyy-MM-dd``."""
    values = [F.col(column).cast("string") for column in columns]
    return F.when(all_not_null(*columns), F.format_string(template, *values))
