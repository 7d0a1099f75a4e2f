"""NumPy forward and backward passes of the recurrent models.

Conventions follow the weight table: layer ``k`` of the recurrence holds
``rnn.weight_ih_l{k}`` (gates x hidden, inputs), ``rnn.weight_hh_l{k}``,
``rnn.bias_ih_l{k}`` and ``rnn.bias_hh_l{k}``; GRU gate blocks are ordered
r, z, n and LSTM blocks i, f, g, o. Every sample starts from a zero state,
so samples are independent and any partition of them gives the same sums.

Backward passes return gradients of the *sum* of per-sample losses; the
training job adds the partial sums of all partitions and divides by the
sample count, which is the full-batch mean gradient.

Inside, samples come last: a sequence is an array [T, F, B] and a gate of one
step is one contiguous block of it, on which NumPy works at full speed.
"""

from __future__ import annotations

import numpy as np

LN_EPS = 1e-5
GATES = {"rnn": 0, "gru": 4, "lstm": 6}  # blocks of values kept per step for the backward pass, beside the outputs


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Logistic function via tanh: stable for large |x| and one vector pass."""
    return 0.5 * (1.0 + np.tanh(0.5 * x))


def sigmoid_of_half(half: np.ndarray) -> None:
    """Replace ``half``, which holds x / 2, by the logistic function of x."""
    np.tanh(half, out=half)
    half *= 0.5
    half += 0.5


def softplus(x: np.ndarray) -> np.ndarray:
    return np.maximum(x, 0.0) + np.log1p(np.exp(-np.abs(x)))


def sum_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sum over steps and samples of ``a`` [T, M, B] times ``b`` [T, N, B]: [M, N]."""
    total = a[0] @ b[0].T
    for t in range(1, len(a)):
        total += a[t] @ b[t].T
    return total


# ---------------------------------------------------------------- one layer


def working_weights(cell: str, w_ih, w_hh, b_ih, b_hh) -> np.ndarray:
    """Weights of [inputs, 1, state] per gate, logistic gates first and halved.

    The order is r, z for a GRU, whose gate n sees inputs and state apart, and i, f, o, g for an LSTM.
    """
    w = np.concatenate([w_ih, (b_ih + b_hh)[:, None], w_hh], axis=1)
    hidden = w_hh.shape[1]
    if cell == "gru":
        return 0.5 * w[: 2 * hidden]
    if cell == "lstm":
        return np.concatenate([0.5 * w[: 2 * hidden], 0.5 * w[3 * hidden :], w[2 * hidden : 3 * hidden]])
    return w


def layer_forward(cell: str, x: np.ndarray, w_ih, w_hh, b_ih, b_hh, keep: bool = True):
    """Run one recurrent layer over ``x`` [T, I, B] from a zero state.

    Returns the outputs [T, H, B] and a cache for the backward pass. With
    ``keep`` false, as in scoring, the gates of one step replace those of the
    step before. All arithmetic has the precision of ``x``.
    """
    if cell not in GATES:
        raise ValueError(f"unknown cell {cell!r}")
    t_len, inputs, b = x.shape
    hidden = w_hh.shape[1]
    # What a step sees: its inputs, a one for the biases and the state before it.
    seen = np.empty((t_len + 1, inputs + 1 + hidden, b), x.dtype)
    seen[:t_len, :inputs] = x
    seen[:, inputs] = 1.0
    seen[0, inputs + 1 :] = 0.0
    out = seen[1:, inputs + 1 :]
    # GRU: n, r, z and the part of n that comes from the state; LSTM: i, f, o, g, the cell state and its tanh.
    gates = np.empty((t_len if keep else 1, GATES[cell] * hidden, b), x.dtype)
    w = working_weights(cell, w_ih, w_hh, b_ih, b_hh)
    if cell == "gru":
        n_in = np.concatenate([w_ih[2 * hidden :], b_ih[2 * hidden :, None]], axis=1)
        n_state = np.concatenate([b_hh[2 * hidden :, None], w_hh[2 * hidden :]], axis=1)
    part = np.empty((hidden, b), x.dtype)
    state = np.zeros((hidden, b), x.dtype)
    for t in range(t_len):
        gate, h = gates[t if keep else 0], out[t]
        known = inputs + 1 + (hidden if t else 0)  # the first state is zero
        if cell == "rnn":
            np.matmul(w[:, :known], seen[t, :known], out=h)
            np.tanh(h, out=h)
        elif cell == "gru":
            n, r, z, more = (gate[k * hidden : (k + 1) * hidden] for k in range(4))
            np.matmul(n_in, seen[t, : inputs + 1], out=n)
            np.matmul(w[:, :known], seen[t, :known], out=gate[hidden : 3 * hidden])
            if t:
                np.matmul(n_state, seen[t, inputs:], out=more)
            else:
                more[:] = n_state[:, :1]
            sigmoid_of_half(gate[hidden : 3 * hidden])
            np.multiply(r, more, out=part)
            n += part
            np.tanh(n, out=n)
            np.subtract(seen[t, inputs + 1 :], n, out=h)
            h *= z
            h += n
        else:
            i, f, o, g, c, tc = (gate[k * hidden : (k + 1) * hidden] for k in range(6))
            np.matmul(w[:, :known], seen[t, :known], out=gate[: 4 * hidden])
            sigmoid_of_half(gate[: 3 * hidden])
            np.tanh(g, out=g)
            np.multiply(f, state, out=c)
            np.multiply(i, g, out=part)
            c += part
            np.tanh(c, out=tc)
            np.multiply(o, tc, out=h)
            state = c
    return out, (cell, seen, w_ih, w_hh, gates)


def layer_backward(cache, d_out: np.ndarray, input_gradient: bool = True):
    """Backpropagate ``d_out`` [T, H, B] through one layer.

    Returns the input gradient [T, I, B], or None if it is not wanted, and
    the weight gradients.
    """
    cell, seen, w_ih, w_hh, gates = cache
    t_len, b = len(seen) - 1, seen.shape[2]
    hidden, inputs = w_hh.shape[1], w_ih.shape[1]
    out = seen[1:, inputs + 1 :]
    # Gate gradients of a step. GRU: n, r, z as the inputs see them, then n as the state sees it.
    d = np.empty((hidden if cell == "rnn" else 4 * hidden, b), seen.dtype)
    d_in = d_state = d
    if cell == "gru":
        d_in, d_state = d[: 3 * hidden], d[hidden:]
        w_ih = np.concatenate([w_ih[2 * hidden :], w_ih[: 2 * hidden]])
    to_state, to_input = np.ascontiguousarray(w_hh.T), np.ascontiguousarray(w_ih.T)
    dx = np.empty((t_len, inputs, b), seen.dtype) if input_gradient else None
    g_in = np.zeros((len(w_ih), inputs + 1), seen.dtype)
    g_state = np.zeros((len(w_hh), 1 + hidden), seen.dtype)
    dh = d_out[t_len - 1].copy()
    dc = np.zeros((hidden, b), seen.dtype)
    rest = np.empty((2 * hidden, b), seen.dtype)
    one, two = rest[:hidden], rest[hidden:]
    for t in range(t_len - 1, -1, -1):
        if cell == "rnn":
            np.multiply(out[t], out[t], out=d)
            np.subtract(1.0, d, out=d)
            d *= dh
        elif cell == "gru":
            n, r, z, more = (gates[t, k * hidden : (k + 1) * hidden] for k in range(4))
            dn, dr, dz, dn_state = (d[k * hidden : (k + 1) * hidden] for k in range(4))
            np.subtract(1.0, gates[t, hidden : 3 * hidden], out=rest)
            two *= dh
            np.subtract(out[t], n, out=dz)  # z * (previous state - n)
            dz *= two
            np.multiply(n, n, out=dn)
            np.subtract(1.0, dn, out=dn)
            dn *= two
            np.multiply(dn, r, out=dn_state)
            np.multiply(one, more, out=dr)
            dr *= dn_state
        else:
            i, f, o, g, _, tc = (gates[t, k * hidden : (k + 1) * hidden] for k in range(6))
            di, df, dg, do = (d[k * hidden : (k + 1) * hidden] for k in range(4))
            np.multiply(dh, o, out=one)
            np.multiply(tc, tc, out=two)
            np.subtract(1.0, two, out=two)
            two *= one
            dc += two
            np.subtract(1.0, o, out=do)
            do *= tc
            do *= one
            np.multiply(dc, i, out=one)
            np.multiply(g, g, out=dg)
            np.subtract(1.0, dg, out=dg)
            dg *= one
            np.subtract(1.0, i, out=di)
            di *= g
            di *= one
            dc *= f
            np.subtract(1.0, f, out=df)
            df *= dc
            df *= gates[t - 1, 4 * hidden : 5 * hidden] if t else 0.0
        g_in += d_in @ seen[t, : inputs + 1].T
        if input_gradient:
            np.matmul(to_input, d_in, out=dx[t])
        if not t:  # the first state is zero
            g_state[:, 0] += d_state.sum(axis=1)
            break
        g_state += d_state @ seen[t, inputs:].T
        if cell == "gru":
            dh *= z
            np.matmul(to_state, d_state, out=one)
            dh += one
        else:
            np.matmul(to_state, d_state, out=dh)
        dh += d_out[t - 1]
    if cell == "gru":
        g_in = np.concatenate([g_in[hidden:], g_in[:hidden]])
    return dx, {"w_ih": g_in[:, :-1], "b_ih": g_in[:, -1], "w_hh": g_state[:, 1:], "b_hh": g_state[:, 0]}


# ------------------------------------------------------------------- stacks


def layer_weights(params: dict, k: int, direction: str = "") -> list[np.ndarray]:
    return [params[f"rnn.{name}_l{k}{direction}"] for name in ("weight_ih", "weight_hh", "bias_ih", "bias_hh")]


def stack_forward(params, cell: str, num_layers: int, x: np.ndarray, masks=None, keep: bool = True):
    """Stacked layers over ``x`` [T, I, B]; returns [T, H, B].

    ``masks[k]`` (inverted dropout, [B, T, H]) applies to layer k's output. A
    layer with ``_reverse`` weights also runs from the last step to the first
    and passes on both outputs, forward first.
    """
    caches = []
    inp = x
    for k in range(num_layers):
        out, cache = layer_forward(cell, inp, *layer_weights(params, k), keep)
        back_cache = None
        if f"rnn.weight_ih_l{k}_reverse" in params:
            back, back_cache = layer_forward(cell, inp[::-1], *layer_weights(params, k, "_reverse"), keep)
            out = np.concatenate([out, back[::-1]], axis=1)
        mask = masks[k] if masks is not None and k < num_layers - 1 else None
        if mask is not None:
            mask = mask.transpose(1, 2, 0)
        caches.append((cache if keep else None, back_cache if keep else None, mask))
        inp = out * mask if mask is not None else out
    return inp, caches


def keep_layer_gradients(grads: dict, k: int, g: dict, direction: str = "") -> None:
    grads[f"rnn.weight_ih_l{k}{direction}"] = g["w_ih"]
    grads[f"rnn.weight_hh_l{k}{direction}"] = g["w_hh"]
    grads[f"rnn.bias_ih_l{k}{direction}"] = g["b_ih"]
    grads[f"rnn.bias_hh_l{k}{direction}"] = g["b_hh"]


def stack_backward(caches, d: np.ndarray, grads: dict, input_gradient: bool = True):
    """Backward through the stack from ``d`` [T, H, B]; returns the gradient of its input if wanted."""
    for k in range(len(caches) - 1, -1, -1):
        cache, back_cache, mask = caches[k]
        top = d * mask if mask is not None else d
        hidden = cache[3].shape[1]
        wanted = input_gradient or k > 0
        d, g = layer_backward(cache, top[:, :hidden], wanted)
        keep_layer_gradients(grads, k, g)
        if back_cache is not None:
            d_back, g = layer_backward(back_cache, top[::-1, hidden:], wanted)
            keep_layer_gradients(grads, k, g, "_reverse")
            d = d + d_back[::-1] if wanted else None
    return d


# -------------------------------------------------------------------- heads


def layer_norm_forward(h, w, b):
    """Normalise the units of each sample of ``h`` [H, B]."""
    mu = h.mean(axis=0)
    var = h.var(axis=0)
    inv = 1.0 / np.sqrt(var + LN_EPS)
    xhat = (h - mu) * inv
    return xhat * w[:, None] + b[:, None], (xhat, inv, w)


def layer_norm_backward(cache, d_out):
    xhat, inv, w = cache
    n = len(xhat)
    dxhat = d_out * w[:, None]
    dh = inv / n * (n * dxhat - dxhat.sum(axis=0) - xhat * (dxhat * xhat).sum(axis=0))
    return dh, (d_out * xhat).sum(axis=1), d_out.sum(axis=1)


def softmax_time(e):
    """Softmax over the steps of ``e`` [T, B]."""
    a = np.exp(e - e.max(axis=0))
    return a / a.sum(axis=0)


def pooled_steps(alpha, seq):
    """Steps of ``seq`` [T, H, B] added up with the weights ``alpha`` [T, B]."""
    total = seq[0] * alpha[0]
    for t in range(1, len(seq)):
        total += seq[t] * alpha[t]
    return total


def pooled_steps_backward(alpha, seq, d_ctx):
    """Gradients of :func:`pooled_steps`: of the scores before the softmax [T, B] and of ``seq``."""
    d_alpha = np.stack([(step * d_ctx).sum(axis=0) for step in seq])
    return alpha * (d_alpha - (alpha * d_alpha).sum(axis=0)), alpha[:, None, :] * d_ctx


def conv_forward(x, w, b):
    """1-d convolution over time, width 3, padding 1: [T, I, B] -> [T, F, B]."""
    xp = np.pad(x, ((1, 1), (0, 0), (0, 0)))
    out = np.zeros((len(x), len(w), x.shape[2]), x.dtype) + b[:, None]
    for k in range(w.shape[2]):
        out += np.matmul(w[:, :, k], xp[k : k + len(x)])
    return out, xp


def conv_backward(xp, w, d_out):
    dw = np.stack([sum_products(d_out, xp[k : k + len(d_out)]) for k in range(w.shape[2])], axis=2)
    return dw, d_out.sum(axis=2).sum(axis=0)


def forward(arch: str, params: dict, num_layers: int, x: np.ndarray, masks: dict | None = None, keep: bool = True):
    """Model output per sample of ``x`` [B, T, I] and a cache for :func:`backward`.

    Regressors return the scaled forecast, the GRU classifier a probability,
    the attention classifier a logit. ``masks`` holds dropout masks when
    training ("layers": per-layer [B, T, H], "head": [B, H]); ``keep=False``
    skips what only the backward pass needs.
    """
    cell = {"rnn_regressor": "rnn", "lstm_regressor": "lstm"}.get(arch, "gru")
    cache = {"arch": arch}
    inp = np.ascontiguousarray(x.transpose(1, 2, 0))
    if arch == "conv_gru_regressor":
        pre, xp = conv_forward(inp, params["conv.weight"], params["conv.bias"])
        cache["conv"] = (xp, pre)
        inp = np.maximum(pre, 0.0)
    layer_masks = masks.get("layers") if masks else None
    seq, cache["stack"] = stack_forward(params, cell, num_layers, inp, layer_masks, keep)
    head_mask = masks["head"].T if masks and masks.get("head") is not None else None
    if arch in ("gru_regressor", "rnn_regressor", "lstm_regressor"):
        cache["head"] = (seq,)
        return params["fc.weight"][0] @ seq[-1] + params["fc.bias"][0], cache
    if arch == "conv_gru_regressor":
        hidden = seq.shape[1]
        wa, ba, v = params["attention.weight"], params["attention.bias"], params["attention.v"][0]
        ts = np.matmul(wa[:, :hidden], seq)
        ts += wa[:, hidden:] @ seq[-1] + ba[:, None]
        np.tanh(ts, out=ts)
        alpha = softmax_time(v @ ts)
        ctx = pooled_steps(alpha, seq)
        cache["head"] = (seq, ts, alpha, ctx)
        return params["fc.weight"][0] @ ctx + params["fc.bias"][0], cache
    if arch == "gru_classifier":
        h = seq[-1]
        hd = h * head_mask if head_mask is not None else h
        u, ln = layer_norm_forward(hd, params["layer_norm.weight"], params["layer_norm.bias"])
        z = params["fc.weight"][0] @ u + params["fc.bias"][0]
        cache["head"] = (seq, ln, u, head_mask)
        return sigmoid(z), cache
    if arch == "gru_attention_classifier":
        alpha = softmax_time(params["attention.weight"][0] @ seq + params["attention.bias"][0])
        ctx = pooled_steps(alpha, seq)
        cd = ctx * head_mask if head_mask is not None else ctx
        u, ln = layer_norm_forward(cd, params["layer_norm.weight"], params["layer_norm.bias"])
        cache["head"] = (seq, alpha, ln, u, head_mask)
        return params["fc.weight"][0] @ u + params["fc.bias"][0], cache
    raise ValueError(f"unknown architecture {arch!r}")


def backward(params: dict, num_layers: int, cache: dict, d_out: np.ndarray) -> dict:
    """Gradients of ``sum(d_out * output)`` with respect to every parameter.

    For the GRU classifier ``d_out`` is taken with respect to the logit.
    """
    arch = cache["arch"]
    grads: dict[str, np.ndarray] = {}
    d_out = d_out.reshape(-1)
    d_top = np.outer(params["fc.weight"][0], d_out)
    grads["fc.bias"] = np.array([d_out.sum()])
    seq = cache["head"][0]
    if arch in ("gru_regressor", "rnn_regressor", "lstm_regressor"):
        grads["fc.weight"] = (seq[-1] @ d_out)[None, :]
        d_seq = np.zeros_like(seq)
        d_seq[-1] = d_top
    elif arch == "conv_gru_regressor":
        _, ts, alpha, ctx = cache["head"]
        hidden = seq.shape[1]
        wa, v = params["attention.weight"], params["attention.v"][0]
        grads["fc.weight"] = (ctx @ d_out)[None, :]
        d_e, d_seq = pooled_steps_backward(alpha, seq, d_top)
        grads["attention.v"] = sum_products(d_e[:, None, :], ts)
        d_s = 1.0 - ts * ts
        d_s *= v[:, None]
        d_s *= d_e[:, None, :]
        d_last = d_s.sum(axis=0)
        grads["attention.weight"] = np.concatenate([sum_products(d_s, seq), d_last @ seq[-1].T], axis=1)
        grads["attention.bias"] = d_last.sum(axis=1)
        d_seq += np.matmul(wa[:, :hidden].T, d_s)
        d_seq[-1] += wa[:, hidden:].T @ d_last
    else:
        ln, u, mask = cache["head"][-3:]
        grads["fc.weight"] = (u @ d_out)[None, :]
        d_ctx, grads["layer_norm.weight"], grads["layer_norm.bias"] = layer_norm_backward(ln, d_top)
        if mask is not None:
            d_ctx = d_ctx * mask
        if arch == "gru_classifier":
            d_seq = np.zeros_like(seq)
            d_seq[-1] = d_ctx
        else:
            d_e, d_seq = pooled_steps_backward(cache["head"][1], seq, d_ctx)
            grads["attention.weight"] = sum_products(d_e[:, None, :], seq)
            grads["attention.bias"] = np.array([d_e.sum()])
            d_seq += d_e[:, None, :] * params["attention.weight"][0][:, None]
    convolved = arch == "conv_gru_regressor"
    d_inp = stack_backward(cache["stack"], d_seq, grads, convolved)
    if convolved:
        xp, pre = cache["conv"]
        grads["conv.weight"], grads["conv.bias"] = conv_backward(xp, params["conv.weight"], d_inp * (pre > 0))
    return grads
