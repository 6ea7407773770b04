"""Export rasters as GeoTIFF files for GIS tools.

Each stored block maps to one TIFF tile, and uncompressed tiles have fixed byte offsets. Blocks can
therefore be encoded independently and concatenated in order after a small header.
"""

import math
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    greatest,
    least,
    lit,
    when,
)

from tideglass.functions.columns import floor_to
from tideglass.functions.pixels import BLOCK_SIZE
from tideglass.operators.core.arrow import split_batches, append_columns
from tideglass.operators.core.joins import lookup_join
from tideglass.operators.imagery.blocks import BLOCKS_PER_BATCH, stack_blocks
from tideglass.operators.imagery.scenes import GRID_COLUMNS, RASTER_KEYS
from tideglass.sources.archive import object_key
from tideglass.sources.named_files import write_named_files

# TIFF field type codes (SHORT, LONG, DOUBLE, ASCII), keyed by struct format character.
_FIELD_TYPES = {"H": 3, "I": 4, "d": 12, "B": 2}

# GeoKey directory: geographic model type, PixelIsArea raster type and WGS84 (EPSG:4326).
_GEO_KEYS = (1, 1, 0, 3, 1024, 0, 1, 2, 1025, 0, 1, 1, 2048, 0, 1, 4326)

_TILE_BYTES = 2 * BLOCK_SIZE * BLOCK_SIZE


def export_geotiffs(
    tiles: DataFrame, areas: DataFrame, output_dir: str, sheet_side: int = 4096
) -> DataFrame:
    """Write the rasters of known areas to ``<aoi_id>/<object key>`` and return one row per file.

    Rasters wider or taller than ``sheet_side`` pixels are split into sheets that are written in
    parallel. Each sheet's file name is suffixed with its row and column offset.
    """
    if sheet_side % BLOCK_SIZE:
        raise ValueError(f"sheet_side must be a multiple of {BLOCK_SIZE}")
    top = floor_to("row_off", sheet_side)
    left = floor_to("col_off", sheet_side)
    needs_split = greatest("height", "width") > sheet_side
    suffix = when(needs_split, format_string("_%d_%d", top, left)).otherwise("")
    sheet_blocks = lookup_join(
        tiles, areas.select("aoi_id", "aoi_name"), ["aoi_id"]
    ).withColumns(
        {
            "file_path": concat_ws("/", "aoi_id", object_key(suffix)),
            "height": least(col("height") - top, lit(sheet_side)),
            "width": least(col("width") - left, lit(sheet_side)),
            "x0": col("x0") + left * col("dx"),
            "y0": col("y0") - top * col("dy"),
            "row_off": col("row_off") - top,
            "col_off": col("col_off") - left,
        }
    )
    is_first_block = (col("row_off") == 0) & (col("col_off") == 0)
    grid = when(is_first_block, F.struct(*GRID_COLUMNS)).alias("grid")
    chunks = sheet_blocks.select(
        "file_path", "row_off", "col_off", "block_width", "pixels", grid
    ).mapInArrow(
        _encode_tiles, "file_path string, row_off int, col_off int, content binary"
    )
    write_named_files(chunks, output_dir, ["row_off", "col_off"])
    return sheet_blocks.filter(is_first_block).select(
        *RASTER_KEYS, "file_path", *GRID_COLUMNS
    )


def _encode_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, BLOCKS_PER_BATCH):
        tiles = stack_blocks(batch, "pixels")[0].astype("<u2")
        headers = [
            _build_tiff_header(**grid) if grid else b""
            for grid in batch.column("grid").to_pylist()
        ]
        content = [header + tile.tobytes() for header, tile in zip(headers, tiles)]
        yield append_columns(
            batch.select(["file_path", "row_off", "col_off"]), content=content
        )


def _build_tiff_header(
    height: int, width: int, x0: float, y0: float, dx: float, dy: float
) -> bytes:
    tile_count = math.ceil(height / BLOCK_SIZE) * math.ceil(width / BLOCK_SIZE)
    header_size = 512 + 8 * tile_count
    fields = {
        256: ("I", [width]),
        257: ("I", [height]),
        258: ("H", [16]),  # BitsPerSample
        259: ("H", [1]),  # Compression: none
        262: ("H", [1]),  # PhotometricInterpretation: BlackIsZero
        322: ("H", [BLOCK_SIZE]),
        323: ("H", [BLOCK_SIZE]),
        324: (
            "I",
            range(header_size, header_size + tile_count * _TILE_BYTES, _TILE_BYTES),
        ),  # TileOffsets
        325: ("I", [_TILE_BYTES] * tile_count),
        33550: ("d", [dx, dy, 0]),
        33922: ("d", [0, 0, 0, x0, y0, 0]),
        34735: ("H", _GEO_KEYS),
        42113: ("B", b"0\0"),  # GDAL_NODATA
    }
    header = struct.pack("<2sHIH", b"II", 42, 8, len(fields))
    overflow = b""
    overflow_offset = len(header) + 12 * len(fields) + 4
    for tag, (format_char, values) in fields.items():
        data = struct.pack(f"<{len(values)}{format_char}", *values)
        if len(data) > 4:
            data, overflow = (
                struct.pack("<I", overflow_offset + len(overflow)),
                overflow + data,
            )
        header += struct.pack(
            "<HHI4s", tag, _FIELD_TYPES[format_char], len(values), data
        )
    return (header + bytes(4) + overflow).ljust(header_size, b"\0")
