"""Streaming job that applies staff requests and keeps the spreadsheet export up to date."""

from tallyhouse.accounts.edits import apply_requests
from tallyhouse.accounts.export import export_if_changed
from tallyhouse.schema import ACCOUNT_REQUESTS
from tallyhouse.streaming.runner import Stream


def build_edit_stream(export_folder: str) -> Stream:
    """Build a stream that regenerates the export after each micro-batch that changes an account.

    The export records which table state it was built from. If the job stops between publishing the
    tables and exporting them, the replayed batch applies no changes but still refreshes the export.
    """
    return Stream(
        "edits",
        apply_requests,
        ACCOUNT_REQUESTS,
        lambda tables: export_if_changed(tables, export_folder),
    )
