"""NumPy forward pass of the patch CNN, run on one mini-batch of patches within a task.

Three convolutional layers, each followed by pooling, feed two dense layers. Weights are indexed by
output, input and then kernel row and column.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

Network = dict[str, np.ndarray]

LAYERS = ("conv1", "conv2", "conv3", "dense1", "dense2")
FEATURE_SIDE = 4


def predict_probabilities(network: Network, images: np.ndarray) -> np.ndarray:
    """Return the predicted probability for each square image in a batch."""
    maps = images[..., None]
    for layer, pool in (
        ("conv1", _max_pool),
        ("conv2", _max_pool),
        ("conv3", _average_and_flatten),
    ):
        maps = pool(np.maximum(_convolve(network, layer, maps), 0))
    logits = _dense(network, "dense2", np.maximum(_dense(network, "dense1", maps), 0))[
        :, 0
    ]
    return np.exp(-np.logaddexp(0, -logits))


def _dense(network: Network, layer: str, inputs: np.ndarray) -> np.ndarray:
    return inputs @ network[f"{layer}.weight"].T + network[f"{layer}.bias"]


def _convolve(network: Network, layer: str, maps: np.ndarray) -> np.ndarray:
    """Apply a zero-padded 3 x 3 convolution to (image, row, column, channel) feature maps."""
    padded = np.pad(maps, ((0, 0), (1, 1), (1, 1), (0, 0)))
    windows = np.moveaxis(sliding_window_view(padded, (3, 3), axis=(1, 2)), 3, 5).copy()
    kernels = network[f"{layer}.weight"].transpose(2, 3, 1, 0)
    return np.tensordot(windows, kernels, 3) + network[f"{layer}.bias"]


def _max_pool(maps: np.ndarray) -> np.ndarray:
    even_size = maps.shape[1] // 2 * 2
    return np.maximum.reduce(
        [maps[:, row:even_size:2, col:even_size:2] for row in (0, 1) for col in (0, 1)]
    )


def _average_and_flatten(maps: np.ndarray) -> np.ndarray:
    """Apply adaptive average pooling and flatten, so any patch size fits the dense layers."""
    size = maps.shape[1]
    edges = np.arange(FEATURE_SIDE + 1)[:, None] * size / FEATURE_SIDE
    indices = np.arange(size)
    in_window = (indices >= np.floor(edges[:-1])) & (indices < np.ceil(edges[1:]))
    axis_weights = in_window / in_window.sum(axis=1, keepdims=True)
    pool_weights = np.einsum("ar,bc->rcab", axis_weights, axis_weights).astype(
        maps.dtype
    )
    return np.tensordot(maps, pool_weights, ((1, 2), (0, 1))).reshape(len(maps), -1)
