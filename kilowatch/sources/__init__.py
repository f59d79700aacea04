"""Readers of the raw extracts and writers of job outputs."""

from kilowatch.sources.tables import (
    read_clients,
    read_invoices,
    read_raw,
    read_scores,
)
