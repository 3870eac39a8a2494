"""The arithmetic that a task runs on one slab of samples.

Sequences are laid out as (step, feature, sample) and vectors as (feature, sample), so that every
gate is one contiguous block. Each function returns its output, and a function that takes the
output's gradient, adds to the layer's gradient ``grad`` and returns the input's gradient. Those that take
a ``shape`` build such a stage for inputs of that shape. It keeps its arrays from slab to slab, so what it
returns holds only until it runs again, and it goes backward only once.

The functions of the temperature families also run several networks of one shape at once. Weights and
vectors then have a leading axis of *lanes*, one per network, and sequences have it after the steps.
Each lane gets the very operations that it would get alone.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import cycle
from typing import NamedTuple

import numpy as np

OutputWithBackward = tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]
Stage = Callable[[np.ndarray], OutputWithBackward]

_CACHE_LINE, _LEAST_ALIGNED_BYTES = 64, 16 << 10
_SMALL_BATCH_SIZE = 32


class Layer(NamedTuple):
    """Input weights ``w``, recurrent weights ``u`` (without rows if there are none) and biases ``b``.

    While a network trains, ``grad`` is a layer of the same shapes that collects their gradients.
    """

    kind: str
    w: np.ndarray
    u: np.ndarray
    b: np.ndarray
    grad: Layer | None = None


def lazy_stage(
    build: Callable[..., Stage], *arguments: object, keep: bool = True
) -> Stage:
    """A stage that is built for the shape and type of its input, and with ``keep`` used again until these change."""
    built = lru_cache(1 if keep else 0)(partial(build, *arguments))
    return lambda x: built(x.shape, x.dtype)(x)


def dense(layer: Layer, x: np.ndarray) -> OutputWithBackward:
    """An affine map of a vector."""
    across = layer.w.swapaxes(-1, -2)
    y = across * x if across.shape[-1] == 1 else across @ x
    y += layer.b[..., None]

    def backward(dy):
        _accumulate_gradients(layer.grad, x @ _to_sample_major(dy), dy)
        return layer.w * dy if dy.shape[-2] == 1 else layer.w @ dy

    return y, backward


def _accumulate_gradients(grad: Layer, dw: np.ndarray, dy: np.ndarray) -> None:
    """Collect the gradient of an affine map's weights, and from that of its output the one of its biases."""
    np.add(grad.w, dw, grad.w)
    np.add(grad.b, np.add.reduce(dy, axis=-1), grad.b)


def lstm(
    layer: Layer, passes_on: bool, shape: tuple[int, ...], dtype: np.dtype
) -> Stage:
    """The hidden state after every step. A first layer need not pass a gradient on.

    Gates are kept from step to step only while training. Lanes lie next to the samples here, so that all but
    the products treat them as more samples. The gradient that it is given may cover only the last steps.
    """
    steps, *lanes, inputs, n = shape
    units = layer.u.shape[-2]
    rows = inputs + units + 1
    passed = slice(0 if passes_on else inputs, -1)
    half = np.array(0.5, dtype)
    one = np.array(1, dtype)
    weights, dweights, dstep = _empty_aligned((3, *lanes, rows, 4 * units), dtype)
    halved = dstep.reshape(*lanes, 4 * units, rows)
    unbiased = weights[..., passed, :]

    fed = _empty_aligned((steps + 1, rows, *lanes, n), dtype)
    fed[0], fed[:, -1] = 0, 1
    fed_by_lane = fed.swapaxes(1, -2)
    di, df, do, dg = sums = _empty_aligned((4, units, *lanes, n), dtype)
    dlogistic = sums[:3]
    flat = sums.reshape(-1, *lanes, n).swapaxes(0, -2)
    cell, term = _empty_aligned((2, units, *lanes, n), dtype)
    kept = [
        (z[:4], z[:3], *z)
        for z in _empty_aligned((steps if layer.grad else 1, 6, *cell.shape), dtype)
    ]
    by_step = list(
        zip(
            fed_by_lane,
            fed_by_lane[1:, ..., passed, :],
            fed[1:, inputs:-1],
            cycle(kept),
        )
    )

    def backward(dy):
        dh = np.zeros_like(cell)
        dcell = cell
        given = list(dy.swapaxes(1, -2))
        dweights[:] = dcell[:] = 0
        for t in reversed(range(steps)):
            read, dread, hidden, (_, logistic, i, f, o, g, retained, squashed) = (
                by_step[t]
            )
            if given:
                dh += given.pop()
            np.subtract(one, logistic, dlogistic)
            np.multiply(do, np.multiply(dh, hidden, term), do)
            dcell -= np.multiply(term, squashed, term)
            dcell += np.multiply(dh, o, term)
            np.multiply(di, np.multiply(np.multiply(dcell, i, dg), g, term), di)
            np.subtract(dg, np.multiply(term, g, term), dg)
            np.multiply(df, np.multiply(dcell, retained, term), df)
            dcell *= f
            np.add(dweights, np.matmul(read, _to_sample_major(flat), dstep), dweights)
            if t or passes_on:
                # This step's output is not needed again, so the gradient of its input takes that place, still in cache.
                np.matmul(unbiased, flat, dread)
                dh = hidden
        _swap_last_gates(dweights, dstep)
        layer.grad.w[:] += dstep[..., :inputs, :]
        layer.grad.u[:] += dstep[..., inputs:-1, :]
        layer.grad.b[:] += dstep[..., -1, :]
        return fed_by_lane[1:, ..., :inputs, :] if passes_on else None

    def stage(x):
        _swap_last_gates(
            np.concatenate([layer.w, layer.u, layer.b[..., None, :]], -2, dstep),
            weights,
        )
        # logistic(z) = (1 + tanh(z / 2)) / 2, so with halved weights one tanh call serves all four gates.
        halved[:] = weights.swapaxes(-1, -2)
        halved[..., : 3 * units, :] *= half
        fed_by_lane[:-1, ..., :inputs, :], cell[:] = x, 0
        for (
            read,
            _,
            hidden,
            (gates, logistic, i, f, o, g, retained, squashed),
        ) in by_step:
            np.matmul(halved, read, flat)
            np.tanh(sums, gates)
            logistic *= half
            logistic += half
            np.multiply(f, cell, retained)
            np.add(np.multiply(i, g, cell), retained, cell)
            np.multiply(o, np.tanh(cell, squashed), hidden)
        return fed_by_lane[1:, ..., inputs:-1, :], backward

    return stage


def _to_sample_major(values: np.ndarray) -> np.ndarray:
    """Samples as rows. A few are copied, since BLAS has its fast path for small products only in that layout."""
    rows = values.swapaxes(-1, -2)
    return rows.copy() if values.shape[-1] < _SMALL_BATCH_SIZE else rows


def _empty_aligned(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """An empty array. A large one starts on a cache line, so that no vector load or store straddles two."""
    if (size := math.prod(shape) * dtype.itemsize) < _LEAST_ALIGNED_BYTES:
        return np.empty(shape, dtype)
    raw = np.empty(size + _CACHE_LINE, np.uint8)
    return np.ndarray(shape, dtype, raw, -raw.ctypes.data % _CACHE_LINE)


def _swap_last_gates(weights: np.ndarray, swapped: np.ndarray) -> None:
    """Copy from the stored order i, f, g, o to one with the three logistic gates side by side, or back."""
    by_gate = -1, 4, weights.shape[-1] // 4
    weights.reshape(by_gate).take(
        (0, 1, 3, 2), axis=1, out=swapped.reshape(by_gate), mode="clip"
    )


def both_ways(
    ahead: Stage, back: Stage, final: bool, x: np.ndarray
) -> OutputWithBackward:
    """Two LSTMs that read in opposite directions, joined per step.

    The ``final`` pair gives a single step, which holds both final states.
    """
    last, every = slice(-1, None), slice(None)
    kept, realign = (last, last) if final else (every, slice(None, None, -1))
    first, first_backward = ahead(x)
    second, second_backward = back(x[::-1])
    units = first.shape[1]

    def backward(dy):
        dx = first_backward(dy[:, :units])
        reversed_dx = second_backward(dy[realign, units:])
        return None if dx is None else np.add(dx, reversed_dx[::-1], dx)

    return np.concatenate([first[kept], second[realign]], axis=1), backward


def relu(x: np.ndarray) -> OutputWithBackward:
    """It overwrites its input, and later the gradient that it is given."""
    # NumPy vectorizes the maximum of two arrays, but not that of an array and a number.
    return np.maximum(
        x, np.zeros(x.shape[-2:], x.dtype), out=x
    ), lambda dy: np.multiply(dy, x > 0, dy)


def relu_output(x: np.ndarray) -> OutputWithBackward:
    """A ReLU that passes on a pull upwards even where it is flat, so that an output stuck at zero recovers."""
    return np.maximum(x, 0), lambda dy: dy * ((x > 0) | (dy < 0))


def tanh(x: np.ndarray) -> OutputWithBackward:
    y = np.tanh(x)
    return y, lambda dy: dy * (1 - y * y)


def dropout(
    rate: float, rng: np.random.Generator | None, x: np.ndarray
) -> OutputWithBackward:
    """Zero a random share of the values and scale up the rest. Without ``rng``, as in scoring, do nothing."""
    if rng is None or not rate:
        return x, lambda dy: dy
    draws = (
        rng.bit_generator.random_raw(x.size // 4 + 1)
        .view(np.uint16)[: x.size]
        .reshape(x.shape)
    )
    mask = (draws >= int(rate * 65536)).astype(x.dtype)
    mask *= 1 / (1 - rate)
    return x * mask, lambda dy: np.multiply(dy, mask, mask)


def last_step(x: np.ndarray) -> OutputWithBackward:
    """The last step of an LSTM. Earlier ones have no gradient, so it passes on that of this step alone."""
    return x[-1], lambda dy: dy[None]


def flatten(x: np.ndarray) -> OutputWithBackward:
    """All steps of a sequence as one vector."""
    return np.ascontiguousarray(x).reshape(-1, x.shape[-1]), lambda dy: dy.reshape(
        x.shape
    )


def paired_halves(x: np.ndarray) -> OutputWithBackward:
    """The input without the last step of each half, if that has no partner. It passes no gradient on."""
    return (
        x[np.arange(len(x)).reshape(2, -1)[:, : len(x) // 4 * 2].ravel()],
        lambda dy: dy,
    )


def pooled_lstm(filters: Layer, layer: Layer, x: np.ndarray) -> OutputWithBackward:
    """Width-1 ReLU filters, max-pooled over pairs of steps, then an LSTM over the two halves. It passes no gradient on.

    A filter is monotone, so it peaks at the higher or the lower value of a pair and is applied to that alone.
    One that stays at zero over the slab's whole range adds nothing and learns nothing, so training leaves it out.
    """
    (slopes,), n = filters.w, x.shape[-1]
    ends = np.concatenate(
        [
            np.maximum(x[::2], x[1::2]),
            np.minimum(x[::2], x[1::2]),
            np.ones_like(x[::2]),
        ],
        axis=1,
    )
    taps = np.stack([np.maximum(slopes, 0), np.minimum(slopes, 0), filters.b], axis=1)
    silent = (taps @ np.array([x.max(), x.min(), 1], float) <= 0) & bool(layer.grad)
    firing = np.flatnonzero(~silent)
    rows = np.flatnonzero(np.tile(~silent, len(ends) // 2))
    pooled = taps[firing] @ ends
    halves = np.maximum(pooled, np.zeros_like(pooled[0]), out=pooled).reshape(
        2, len(rows), n
    )
    # The wide input is multiplied here, so the LSTM copies neither it nor its weights.
    w = layer.w[rows]
    identity = np.eye(len(layer.b), dtype=x.dtype)
    recurrent = layer._replace(
        w=identity, grad=layer.grad and layer.grad._replace(w=np.zeros_like(identity))
    )
    gates = w.T @ halves
    hidden, recurrent_backward = lstm(recurrent, True, gates.shape, gates.dtype)(gates)

    def backward(dy):
        dgates = recurrent_backward(dy)
        layer.grad.w[rows] += np.add(*(halves @ dgates.swapaxes(1, 2)))
        dpooled = (w @ dgates).reshape(pooled.shape)
        dpooled *= pooled > 0
        at_higher, at_lower, db = np.add.reduce(dpooled @ ends.swapaxes(1, 2)).T
        filters.grad.w[0, firing] += np.where(slopes[firing] < 0, at_lower, at_higher)
        filters.grad.b[firing] += db

    return hidden, backward


def pooled_filters(
    filters: Layer, layer: Layer, shape: tuple[int, ...], dtype: np.dtype
) -> Stage:
    """ReLU filters over every run of steps, averaged in pairs, then one affine map. It passes no gradient on.

    Samples are rows here. Runs are then read where they lie, the filters of a pair are neighbours, and their
    means come out in the order that the map reads.
    """
    steps, *lanes, features, n = shape
    taps, units = filters.w.shape[-2:]
    places = steps - taps // features + 1
    leading = range(len(lanes))
    windows = _empty_aligned((*lanes, n, steps, features), dtype)
    as_sequence = windows.transpose(-2, *leading, -1, -3)
    runs = np.ndarray((*lanes, n, places, taps), dtype, windows, 0, windows.strides)
    filtered, dfiltered = _empty_aligned((2, *lanes, n, places, units), dtype)
    apply_filters = _build_convolution(filters, windows, runs, filtered)
    (evens, odds), (devens, dodds) = (
        filtered.reshape(-1, 2).T,
        dfiltered.reshape(-1, 2).T,
    )
    first_place, *later_places = zip(
        runs.transpose(-2, *leading, -1, -3), dfiltered.transpose(-2, *leading, -3, -1)
    )
    dtaps, dplace = _empty_aligned((2, *filters.w.shape), dtype)
    pooled = _empty_aligned((*lanes, n, places * units // 2), dtype)
    half = np.array(0.5, dtype)
    across = layer.w.swapaxes(-1, -2)
    vectors = pooled.swapaxes(-1, -2)
    means = pooled.ravel()

    def backward(dy):
        dy_rows = dy.swapaxes(-1, -2).copy()
        _accumulate_gradients(layer.grad, vectors @ dy_rows, dy)
        np.matmul(np.multiply(dy_rows, half, dy_rows), across, pooled)
        devens[:] = dodds[:] = means
        np.multiply(dfiltered, filtered > 0, dfiltered)
        np.matmul(*first_place, dtaps)
        for place in later_places:
            np.add(dtaps, np.matmul(*place, dplace), dtaps)
        _accumulate_gradients(
            filters.grad,
            dtaps,
            np.einsum("...pu->...u", dfiltered).swapaxes(-1, -2).copy(),
        )

    def stage(x):
        as_sequence[:] = x
        apply_filters()
        np.multiply(np.add(evens, odds, means), half, means)
        y = across @ vectors
        y += layer.b[..., None]
        return y, backward

    return stage


def _build_convolution(
    filters: Layer, windows: np.ndarray, runs: np.ndarray, filtered: np.ndarray
) -> Callable[[], None]:
    """A function that fills ``filtered`` from the ``runs`` of ``windows``, all of them with samples as rows.

    Where every window is the one before it moved on by a step, each has just one new run to filter. That may
    round differently, so each lane goes by its own windows.
    """
    *lanes, n, places, units = filtered.shape
    distinct, shared = (
        _empty_aligned((*lanes, places + n - 1, width), runs.dtype)
        for width in filters.w.shape[-2:]
    )
    by_window = np.ndarray(
        filtered.shape,
        runs.dtype,
        shared,
        0,
        (*shared.strides[:-1], *shared.strides[-2:]),
    )
    by_run = filtered.reshape(*lanes, -1, units)
    biases = filters.b[..., None, :]
    earlier = windows[..., :-1, 1:, :]
    later = windows[..., 1:, :-1, :]

    def apply_filters():
        jumps = (earlier != later).any(axis=(-3, -2, -1)) | (n == 1)
        if not (all_jump := jumps.all()):
            np.concatenate([runs[..., 0, :, :], runs[..., 1:, -1, :]], -2, distinct)
            relu(np.add(np.matmul(distinct, filters.w, shared), biases, shared))
            filtered[:] = by_window
        for lane in [...] if all_jump else np.flatnonzero(jumps):
            np.matmul(
                runs[lane].swapaxes(-2, -3),
                filters.w[lane, None, :, :],
                filtered[lane].swapaxes(-2, -3),
            )
            relu(
                np.add(
                    by_run[lane], biases[lane].repeat(n * places, axis=-2), by_run[lane]
                )
            )

    return apply_filters
