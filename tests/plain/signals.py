import numpy as np


def dtw_cost(a, b, last_matches=None):
    """Return the minimum DTW path cost, optionally constraining each row's last match."""
    prev_row = []
    for i, x in enumerate(a):
        row = []
        for j, y in enumerate(b):
            cost = abs(x - y)
            candidates = [row[j - 1] + cost] if j else [] if i else [cost]
            if i:
                candidates += [
                    prev_row[j] + cost,
                    prev_row[j - 1] + 2 * cost if j else np.inf,
                ]
            row.append(min(candidates))
        allowed_ends = range(len(b)) if last_matches is None else [last_matches[i]]
        prev_row = [
            total if j in allowed_ends else np.inf for j, total in enumerate(row)
        ]
    return prev_row[-1]


def _digital_filter(low, high, order):
    """Return Butterworth zeros, poles and a unity-gain point using the bilinear transform."""
    prototype = np.exp(1j * np.pi * (2 * np.arange(order) + order + 1) / (2 * order))
    low, high = (np.tan(np.pi * cutoff / 1440) for cutoff in (low, high))
    if low and high:
        scaled = prototype * (high - low) / 2
        root = np.sqrt(scaled**2 - low * high)
        analog_poles = np.append(scaled + root, scaled - root)
        zeros = [1, -1] * order
        unity_gain_z = np.exp(2j * np.arctan(np.sqrt(low * high)))
    else:
        unity_gain_z = -1 if low else 1
        analog_poles = (low + high) * prototype
        zeros = [-unity_gain_z] * order
    return zeros, sorted((1 + analog_poles) / (1 - analog_poles), key=abs), unity_gain_z


def zero_phase_filter(x, low=0, high=0, order=6):
    zeros, poles, unity_gain_z = _digital_filter(low, high, order)
    x, pad_len = np.asarray(x), 3 * (len(poles) + 1)
    signal = [
        *(2 * x[0] - x[pad_len:0:-1]),
        *x,
        *(2 * x[-1] - x[-2 : -pad_len - 2 : -1]),
    ]
    for _ in range(2):
        for zero, pole in zip(zeros, map(complex, poles)):
            gain = complex((unity_gain_z - pole) / (unity_gain_z - zero))
            prev_value = signal[0]
            output = gain * prev_value * (1 - zero) / (1 - pole)
            for t, value in enumerate(signal):
                output = pole * output + gain * (value - zero * prev_value)
                signal[t], prev_value = output, value
        signal.reverse()
    return np.real(signal[pad_len:-pad_len])


def analytic_signal(x):
    weights = 1 + np.sign(np.fft.fftfreq(len(x)))
    weights[np.fft.fftfreq(len(x)) == -0.5] = 1
    return np.fft.ifft(np.fft.fft(x) * weights)
