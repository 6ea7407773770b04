"""Surface classes learned by k-means from the red and near-infrared values of all pixels."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    inline,
    lit,
    posexplode,
    sequence,
    shiftleft,
    struct,
    var_pop,
    when,
)

from tideglass.operators.core.staging import materialize, materialize_with_totals
from tideglass.operators.imagery.scenes import SCENE_KEYS
from tideglass.operators.imagery.vegetation import join_scene_bands

MAX_REFLECTANCE = 10_000

# The first width gives at most 157 × 157 bins, whatever the number of pixels.
_BIN_WIDTHS = (64, 8, 1)
_ROWS_PER_BIN = 8
_ROWS_PER_TASK = 250_000
_RESTARTS = 12
_MAX_ITERATIONS = 30


def _points(tiles: DataFrame) -> DataFrame:
    pixels = join_scene_bands(tiles).select(
        *SCENE_KEYS, "infrared", posexplode("red").alias("index", "b04")
    )
    points = pixels.select(
        *SCENE_KEYS, "b04", col("infrared")[col("index")].alias("b08")
    )
    return points.filter(
        col("b04").between(1, MAX_REFLECTANCE) & col("b08").between(1, MAX_REFLECTANCE)
    )


def fit_cluster_centres(
    tiles: DataFrame, classes: int = 4
) -> list[tuple[float, float]]:
    """The (red, near infrared) centres of the classes, by ascending near infrared.

    All pixels are summed into a two-dimensional histogram, and weighted k-means runs on the bins'
    centres of mass. Bins are made finer, down to single values, until the spread within them is
    small beside the spread within the classes. With fewer distinct pixels than classes, centres
    repeat.
    """
    red = col("b04").cast("double")
    infrared = col("b08").cast("double")
    centres = [(0.0, 0.0)]
    for width in _BIN_WIDTHS:
        place = (shiftleft(floor(red / width), 16) + floor(infrared / width)).alias(
            "bin"
        )
        bins, totals = materialize_with_totals(
            _points(tiles)
            .groupBy(place)
            .agg(
                F.count("*").alias("weight"),
                array_to_vector(array(avg(red), avg(infrared))).alias("features"),
                (var_pop(red) + var_pop(infrared)).alias("variance"),
            ),
            count=F.count("*"),
            points=F.sum("weight"),
            within_bins=F.sum(col("weight") * col("variance")),
        )
        if not totals["count"]:
            break
        between_bins, centres = _fit_best_k_means(
            bins, totals["count"], totals["points"], classes
        )
        if totals["within_bins"] <= 0.1 * between_bins:
            break
    return sorted((centres * classes)[:classes], key=lambda centre: centre[::-1])


def _fit_best_k_means(
    bins: DataFrame, count: int, points: int, k: int
) -> tuple[float, list[tuple[float, float]]]:
    """The least sum of squared distances of several runs, and its centres.

    MLlib draws its starts by partition and without regard to weights. So heavy bins are split into
    several rows, and all are laid out in a way that no setting affects.
    """
    rows = ceil(col("weight") * (_ROWS_PER_BIN * count / points))
    split = bins.withColumn("row", explode(sequence(lit(1), rows)))
    even = split.select(
        "bin", "row", "features", (col("weight") / rows).alias("weight")
    )
    tasks = 1 + _ROWS_PER_BIN * count // _ROWS_PER_TASK
    even = materialize(
        even.repartition(tasks, "bin", "row").sortWithinPartitions("bin", "row")
    )

    def run(seed: int) -> tuple[float, list[tuple[float, float]]]:
        start = {"initMode": ("k-means||", "random")[seed % 2], "seed": seed}
        model = KMeans(
            k=k, weightCol="weight", maxIter=_MAX_ITERATIONS, tol=0.5, **start
        ).fit(even)
        return model.summary.trainingCost, [
            tuple(at.tolist()) for at in model.clusterCenters()
        ]

    with ThreadPoolExecutor(_RESTARTS) as pool:
        return min(pool.map(run, range(_RESTARTS)))


def count_pixels_by_class(
    tiles: DataFrame, centres: list[tuple[float, float]]
) -> DataFrame:
    """Per scene and class, how many pixels lie nearest to the class's centre."""
    offsets = [(col("b04") - red, col("b08") - infrared) for red, infrared in centres]
    distances = [x * x + y * y for x, y in offsets]
    least = F.least(*distances) if len(distances) > 1 else distances[0]
    nearest = coalesce(
        *[when(distance == least, no) for no, distance in enumerate(distances)]
    )
    classes = [
        struct(
            lit(no).alias("cluster_no"),
            F.count("*").alias("scene_points"),
            count_if(col("nearest") == no).alias("cluster_points"),
            lit(red).alias("centre_b04"),
            lit(infrared).alias("centre_b08"),
        )
        for no, (red, infrared) in enumerate(centres)
    ]
    return (
        _points(tiles)
        .withColumn("nearest", nearest)
        .groupBy(*SCENE_KEYS)
        .agg(array(*classes).alias("classes"))
        .select(*SCENE_KEYS, inline("classes"))
    )
