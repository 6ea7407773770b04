"""Brute-force, in-memory reference implementations of computations that SQL can't express."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np

RASTER_KEY = ("aoi_id", "scene_date", "band")


def distance_km(a: Sequence[float], b: Sequence[float]) -> float:
    """Return the great-circle distance between two (lat, lon) points, using the vector angle."""
    u, v = (
        np.array(
            [
                math.cos(lat) * math.cos(lon),
                math.cos(lat) * math.sin(lon),
                math.sin(lat),
            ]
        )
        for lat, lon in np.radians([a, b])
    )
    return 6371 * math.atan2(np.linalg.norm(np.cross(u, v)), u @ v)


def assemble(
    blocks: Iterable[Mapping], key_cols: Sequence[str] = RASTER_KEY
) -> dict[tuple, dict]:
    """Assemble blocks into rasters, each with its columns and its full ``image``."""
    rasters = {}
    for block in blocks:
        empty_raster = {
            **block,
            "image": np.full((block["height"], block["width"]), -1),
        }
        image = rasters.setdefault(
            tuple(block[name] for name in key_cols), empty_raster
        )["image"]
        pixels = np.reshape(block["pixels"], (-1, block["block_width"]))
        image[block["row_off"] :, block["col_off"] :][:32, :32] = pixels
    return rasters


def latest_ndvi_deltas(rasters: Mapping[tuple, dict]) -> dict[tuple, np.ndarray]:
    """Map (aoi_id, date_old, date_new) to the absolute NDVI delta of the two latest scenes."""
    deltas = {}
    for aoi_id in {key[0] for key in rasters}:
        dates = sorted(
            {date for raster_aoi_id, date, _ in rasters if raster_aoi_id == aoi_id}
        )[-2:]
        scenes = [_compute_scene_ndvi(rasters, aoi_id, date) for date in dates]
        if len(dates) == 2 and all(scenes):
            old, new = scenes
            same_shape = old["ndvi"].shape == new["ndvi"].shape
            deltas[aoi_id, *dates] = abs(
                (new["ndvi"] if same_shape else _resample(new, old)) - old["ndvi"]
            )
    return deltas


def _compute_scene_ndvi(
    rasters: Mapping[tuple, dict], aoi_id: int, date: str
) -> dict | None:
    red = rasters.get((aoi_id, date, "B04"))
    nir = rasters.get((aoi_id, date, "B08"))
    if not red or not nir or red["image"].shape != nir["image"].shape:
        return None
    total = nir["image"] + red["image"]
    return {
        **red,
        "ndvi": (nir["image"] - red["image"]) / np.where(total == 0, np.inf, total),
    }


def _resample(source: dict, target: dict) -> np.ndarray:
    result, (height, width) = np.zeros(target["ndvi"].shape), source["ndvi"].shape
    for row, col in np.ndindex(result.shape):
        u = (target["x0"] + (col + 0.5) * target["dx"] - source["x0"]) / source["dx"]
        v = (source["y0"] - (target["y0"] - (row + 0.5) * target["dy"])) / source["dy"]
        if 0 <= u < width and 0 <= v < height:
            row_weights = _triangle_kernel(
                np.arange(height) - np.clip(v - 0.5, 0, height - 1)
            )
            col_weights = _triangle_kernel(
                np.arange(width) - np.clip(u - 0.5, 0, width - 1)
            )
            result[row, col] = row_weights @ source["ndvi"] @ col_weights
    return result


def _triangle_kernel(distances: np.ndarray) -> np.ndarray:
    return np.maximum(0, 1 - abs(distances))


def patches(
    deltas: Mapping[tuple, np.ndarray], size: int = 16
) -> Iterator[tuple[dict, np.ndarray]]:
    """Tile each delta image and yield every patch's key and values."""
    for scene_pair, image in deltas.items():
        for row in range(0, image.shape[0], size):
            for col in range(0, image.shape[1], size):
                key = dict(
                    zip(
                        ("aoi_id", "date_old", "date_new", "row_px", "col_px"),
                        (*scene_pair, row, col),
                    )
                )
                yield key, image[row : row + size, col : col + size]


def network_score(
    model_weights: Iterable[Mapping], patch: np.ndarray, size: int = 16
) -> float:
    """Run the CNN forward pass on one patch and return its score."""
    tensors = {
        row["tensor_name"]: np.float32(row["weights"]).reshape(row["shape"])
        for row in model_weights
    }
    activations = np.resize(patch, (1, size, size))
    for layer in ("conv1", "conv2", "conv3"):
        side, padded = activations.shape[1], np.pad(
            activations, ((0, 0), (1, 1), (1, 1))
        )
        conv_terms = (
            np.einsum(
                "oi,irc->orc",
                tensors[f"{layer}.weight"][:, :, r, c],
                padded[:, r : r + side, c : c + side],
            )
            for r, c in np.ndindex(3, 3)
        )
        activations = np.maximum(
            sum(conv_terms) + tensors[f"{layer}.bias"][:, None, None], 0
        )
        if layer != "conv3":
            half = side // 2
            activations = (
                activations[:, : 2 * half, : 2 * half]
                .reshape(-1, half, 2, half, 2)
                .max(axis=(2, 4))
            )
    pool_slices = [
        slice(n * side // 4, math.ceil((n + 1) * side / 4)) for n in range(4)
    ]
    features = [
        channel[rows, cols].mean()
        for channel in activations
        for rows in pool_slices
        for cols in pool_slices
    ]
    hidden = np.maximum(tensors["dense1.weight"] @ features + tensors["dense1.bias"], 0)
    return 1 / (
        1 + math.exp(-(tensors["dense2.weight"] @ hidden + tensors["dense2.bias"])[0])
    )


def score_events(
    rasters: Mapping[tuple, dict], model_weights: Sequence[Mapping]
) -> list[dict]:
    """Return the patches that changed between each AOI's two latest scenes, with five scores."""
    events = []
    for key, patch in patches(latest_ndvi_deltas(rasters)):
        if patch.mean() >= 0.15:
            ndvi_score = min(round(float(patch.mean()), 4), 1.0)
            cnn_score = network_score(model_weights, patch)
            scores = {
                "mean_delta": patch.mean(),
                "max_delta": patch.max(),
                "ndvi_score": ndvi_score,
            }
            scores |= {
                "cnn_score": cnn_score,
                "confidence": (ndvi_score + cnn_score) / 2,
            }
            events.append(
                key | {name: round(float(value), 4) for name, value in scores.items()}
            )
    return events


def regions(change_mask: np.ndarray) -> Iterator[list[tuple[int, int]]]:
    """Yield the pixels of each 8-connected component, using flood fill."""
    unvisited = set(map(tuple, np.argwhere(change_mask).tolist()))
    while unvisited:
        region = [unvisited.pop()]
        for row, col in region:
            neighbours = {
                (row + r - 1, col + c - 1) for r, c in np.ndindex(3, 3)
            } & unvisited
            unvisited -= neighbours
            region.extend(neighbours)
        yield region


def project_to_utm(lat: float, lon: float, epsg: int) -> tuple[float, float]:
    """Return (easting, northing) using Snyder's series in "Map Projections: A Working Manual"."""
    e2 = 0.00669437999014
    phi, e_prime2 = math.radians(lat), e2 / (1 - e2)
    n = 6378137 / math.sqrt(1 - e2 * math.sin(phi) ** 2)
    t = math.tan(phi) ** 2
    c = e_prime2 * math.cos(phi) ** 2
    a = math.radians(lon - (epsg % 100 * 6 - 183)) * math.cos(phi)
    arc = 6378137 * (
        (1 - e2 / 4 - 3 * e2**2 / 64 - 5 * e2**3 / 256) * phi
        - (3 * e2 / 8 + 3 * e2**2 / 32 + 45 * e2**3 / 1024) * math.sin(2 * phi)
        + (15 * e2**2 / 256 + 45 * e2**3 / 1024) * math.sin(4 * phi)
        - 35 * e2**3 / 3072 * math.sin(6 * phi)
    )
    east = (
        a
        + (1 - t + c) * a**3 / 6
        + (5 - 18 * t + t * t + 72 * c - 58 * e_prime2) * a**5 / 120
    )
    north = a**2 / 2 + (5 - t + 9 * c + 4 * c * c) * a**4 / 24
    north += (61 - 58 * t + t * t + 600 * c - 330 * e_prime2) * a**6 / 720
    return (
        0.9996 * n * east + 5e5,
        0.9996 * (arc + n * math.tan(phi) * north) + 1e7 * (epsg > 32700),
    )


def reproject(source: Mapping, bbox: Mapping) -> dict:
    """Reproject a downloaded image onto the grid of an AOI's bounding box, pixel by pixel."""
    step = source["pixel_m"] / 111320
    spans = bbox["max_lat"] - bbox["min_lat"], bbox["max_lon"] - bbox["min_lon"]
    image = np.zeros([math.ceil(span / step) for span in spans], dtype=int)
    for row, col in np.ndindex(image.shape):
        lat = bbox["max_lat"] - (row + 0.5) * step
        lon = bbox["min_lon"] + (col + 0.5) * step
        x, y = project_to_utm(lat, lon, source["epsg"])
        r = (source["y0"] - y) // source["pixel_m"]
        c = (x - source["x0"]) // source["pixel_m"]
        in_bbox = lat >= bbox["min_lat"] and lon <= bbox["max_lon"]
        if in_bbox and 0 <= r < source["height"] and 0 <= c < source["width"]:
            image[row, col] = source["image"][int(r), int(c)]
    return {
        "image": image,
        "x0": bbox["min_lon"],
        "y0": bbox["max_lat"],
        "dx": step,
        "dy": step,
    }


def build_preview(
    image: np.ndarray, longest_side: int
) -> tuple[float, float, np.ndarray]:
    """Downsample a raster and return its contrast stretch limits and 8-bit pixel values."""

    def resampling_weights(size: int) -> np.ndarray:
        output_size = max(1, size * longest_side // max(*image.shape, longest_side))
        weights = _triangle_kernel(
            (np.arange(size) + 0.5) * output_size / size
            - (np.arange(output_size)[:, None] + 0.5)
        )
        return weights / weights.sum(axis=1, keepdims=True)

    downsampled = np.round(
        resampling_weights(image.shape[0])
        @ image
        @ resampling_weights(image.shape[1]).T,
        9,
    )
    lo, hi = np.percentile([downsampled] * 3, [2, 98])
    hi = hi if hi > lo else lo + 1
    return (
        lo,
        hi,
        np.floor(np.clip((downsampled - lo) / (hi - lo), 0, 1) * 255).astype(int),
    )


def resample_nearest(source: Mapping, target: Mapping) -> np.ndarray:
    """Resample the source onto the target grid by nearest neighbour, with 0 outside its bounds."""
    result = np.zeros(target["image"].shape, int)
    for row, col in np.ndindex(result.shape):
        source_row = (
            source["y0"] - (target["y0"] - (row + 0.5) * target["dy"])
        ) / source["dy"]
        source_col = (
            target["x0"] + (col + 0.5) * target["dx"] - source["x0"]
        ) / source["dx"]
        if 0 <= source_row < source["height"] and 0 <= source_col < source["width"]:
            result[row, col] = source["image"][int(source_row), int(source_col)]
    return result


def segment_distance(point: np.ndarray, start: np.ndarray, end: np.ndarray) -> float:
    """Return the Euclidean distance from a point to a line segment."""
    direction = end - start
    t = (
        np.clip((point - start) @ direction / (direction @ direction), 0, 1)
        if direction.any()
        else 0
    )
    return float(np.linalg.norm(point - start - t * direction))


def douglas_peucker_count(points: np.ndarray, tolerance: float) -> int:
    """Count the points retained by recursive Douglas-Peucker simplification."""
    distances = [
        segment_distance(point, points[0], points[-1]) for point in points[1:-1]
    ]
    if max(distances, default=0) <= tolerance:
        return min(len(points), 2)
    split = 1 + int(np.argmax(distances))
    return (
        sum(
            douglas_peucker_count(half, tolerance)
            for half in (points[: split + 1], points[split:])
        )
        - 1
    )
