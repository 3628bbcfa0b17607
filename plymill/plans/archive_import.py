"""Build the raw games archive from CSV files, for use by downstream loads and analyses."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import functions as F

from plymill import schemas
from plymill.functions.common import is_full_match
from plymill.sources.csv_reader import number_in_source_order, scan_csv_folder
from plymill.sources.files import Folder
from plymill.sources.tables import save, table_folder
from plymill.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ImportReport:
    records_imported: int
    lines_rejected: int


def import_csv_folder(
    input_folder: Folder, output: Warehouse, line_sep: str | None = None
) -> ImportReport:
    """Overwrite the ``raw_games`` table in the root of ``output``, which can then be used as a data folder.

    Files are read in name order, each using its own header, and no games are filtered out. Missing
    columns and non-integer ratings become null. Malformed lines are quarantined.
    """
    scan = scan_csv_folder(input_folder, line_sep, optional=schemas.OPTIONAL_HEADERS)
    ratings = {
        name: F.when(
            is_full_match(F.col(name), "-?[0-9]+"), F.col(name).try_cast("int")
        )
        for name in ("white_elo", "black_elo")
    }
    records = (
        number_in_source_order(scan.records)
        .withColumns(ratings)
        .select(*schemas.RAW_GAMES.names)
    )
    archive = save(records, table_folder(output.spark, output.root.path, "raw_games"))
    report = ImportReport(
        archive.count(), output.quarantine("csv_lines", scan.rejects).count()
    )
    output.record("import", asdict(report))
    return report
