import math

import numpy as np
import pandas as pd

from barloom.models.trees import BIN_EDGES
from barloom.operators.features import FEATURE_COLUMNS


def prepare(train, unseen, categorical=False):
    """Impute, standardize and one-hot encode both datasets using training statistics."""
    train = pd.DataFrame(train, dtype=float)
    unseen = pd.DataFrame(unseen, dtype=float)
    columns = []
    for name, is_category in zip(train, np.broadcast_to(categorical, train.shape[1])):
        observed, values = train[name].dropna(), pd.concat([train[name], unseen[name]])
        if is_category and observed.nunique() > 1:
            columns += [
                values.fillna(observed.mode()[0]) == level
                for level in np.unique(observed)
            ]
        elif not is_category and observed.std(ddof=0) > 1e-8:
            columns.append(
                ((values - observed.mean()) / observed.std(ddof=0)).fillna(0)
            )
    return np.split(np.column_stack(columns).astype(float), [len(train)])


def pairwise_auc(scores, classes, y):
    total = 0.0
    for label in np.unique(y):
        y_score = (
            scores[:, list(classes).index(label)]
            if label in classes
            else np.zeros(len(y))
        )
        concordance = (
            np.sign(y_score[y == label][:, None] - y_score[y != label]) / 2 + 0.5
        )
        total += concordance.mean() * (y == label).mean()
    return total


def nearest_class(values, centroids):
    values = np.asarray(values, float)
    ranks = np.abs(values[:, None] - np.sort(centroids)).argmin(axis=1) + 1
    return np.where(np.isnan(values), np.nan, ranks)


def _average_path_length(n):
    return n - 1 if n < 3 else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def _path_lengths(nodes, node_index, rows):
    node = nodes[int(node_index)]
    if node["feature"] is None:
        return _average_path_length(node["leaf_size"])
    left, right = (
        _path_lengths(nodes, node[side], rows) for side in ("left_node", "right_node")
    )
    return 1 + np.where(rows[node["feature"]] <= node["threshold"], left, right)


def forest_scores(trees, df, sample_size=100):
    columns = {name: df[name].to_numpy() for name in FEATURE_COLUMNS}
    mean_path = sum(_path_lengths(nodes, 0, columns) for nodes in trees) / len(trees)
    is_complete = df[list(FEATURE_COLUMNS)].notna().all(axis=1)
    return np.where(
        is_complete, 2 ** (-mean_path / _average_path_length(sample_size)), np.nan
    )


def anomaly_flags(scores):
    return np.where(np.isnan(scores), np.nan, np.where(scores > 0.5, -1, 1))


def grow_tree(x, depth, rng, nodes):
    """Append an isolation tree to ``nodes`` and return the index of its root."""
    root_index = len(nodes)
    splittable = np.flatnonzero(x.min(axis=0) < x.max(axis=0))
    nodes.append({"feature": None, "leaf_size": len(x)})
    if depth and len(splittable):
        column = rng.choice(splittable)
        threshold = rng.uniform(x[:, column].min(), x[:, column].max())
        below = (x[:, column] <= threshold) & (x[:, column] < x[:, column].max())
        left, right = (
            grow_tree(x[mask], depth - 1, rng, nodes) for mask in (below, ~below)
        )
        split = {"feature": FEATURE_COLUMNS[column], "threshold": threshold}
        nodes[root_index] = split | {"left_node": left, "right_node": right}
    return root_index


def softmax(logits):
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def naive_bayes(x, y, unseen):
    logits = []
    for rows in (x[y == label] for label in np.unique(y)):
        variance = rows.var(axis=0) + 1e-9
        distance = (
            (unseen - rows.mean(axis=0)) ** 2 / variance + np.log(variance)
        ).sum(axis=1)
        logits.append(np.log(len(rows)) - distance / 2)
    return softmax(np.column_stack(logits))


def linear_discriminant(x, y, unseen):
    classes = [x[y == label] for label in np.unique(y)]
    residuals = np.vstack([rows - rows.mean(axis=0) for rows in classes])
    cholesky = np.linalg.cholesky(
        residuals.T @ residuals / len(x) + 1e-6 * np.eye(x.shape[1])
    )
    whitened = (
        np.linalg.solve(cholesky, (unseen - rows.mean(axis=0)).T) for rows in classes
    )
    logits = [
        np.log(len(rows)) - (z**2).sum(axis=0) / 2 for rows, z in zip(classes, whitened)
    ]
    return softmax(np.column_stack(logits))


def _with_intercept(x):
    return np.column_stack([x, np.ones(len(x))]), np.diag([1.0] * x.shape[1] + [0.0])


def ridge(x, y, unseen):
    design, penalty = _with_intercept(x)
    targets = np.where(y[:, None] == np.unique(y), 1.0, -1.0)
    weights = np.linalg.solve(design.T @ design + penalty, design.T @ targets)
    return _with_intercept(unseen)[0] @ weights


def logistic_regression(x, y, unseen):
    return softmax(_with_intercept(unseen)[0] @ minimize_log_loss(x, y)[0])


def minimize_log_loss(x, y):
    """Return the weights that minimize L2-regularized log loss, and that loss per row."""
    (design, penalty), one_hot = _with_intercept(x), y[:, None] == np.unique(y)
    classes = range(one_hot.shape[1])

    def objective(w):
        likelihoods = np.maximum(softmax(design @ w)[one_hot], 1e-300)
        return -np.log(likelihoods).sum() + (w[:-1] ** 2).sum() / 2

    weights = np.zeros((design.shape[1], len(classes)))
    for _ in range(25):
        p = softmax(design @ weights)
        gradient = design.T @ (p - one_hot) + penalty @ weights
        blocks = [
            [(design.T * p[:, a] * ((a == b) - p[:, b])) @ design for b in classes]
            for a in classes
        ]
        hessian = np.block(blocks) + np.kron(np.eye(len(classes)), penalty)
        hessian += 1e-8 * np.eye(gradient.size)
        step = np.linalg.solve(hessian, gradient.T.ravel()).reshape(len(classes), -1).T
        weights = min((weights - step / 2**k for k in range(4)), key=objective)
        if np.vdot(step, gradient) < 1e-7:
            break
    return weights, objective(weights) / len(y)


def linear_svm(x, y, unseen):
    """Return SVM scores, minimizing squared hinge loss by refitting ridge on margin violators."""
    (design, penalty), columns = _with_intercept(x), []
    for targets in np.where(np.unique(y)[:, None] == y, 1.0, -1.0):
        weights = np.zeros(design.shape[1])
        for _ in range(80):
            violators = design.T * (targets * (design @ weights) < 1)
            refitted = np.linalg.solve(
                violators @ design + 5 * penalty, violators @ targets
            )
            weights += (refitted - weights) / 3
        columns.append(weights)
    return _with_intercept(unseen)[0] @ np.column_stack(columns)


def _threshold_masks(rows):
    """Return a 0/1 matrix marking the rows above each threshold of each feature."""
    return (rows[:, :, None] > BIN_EDGES).reshape(len(rows), -1).astype(float)


def _argmax_with_tolerance(scores):
    return np.flatnonzero(scores >= scores.max() * (1 - 1e-9))[0]


def boosted_stumps(x, y, unseen, stages=50):
    above = _threshold_masks(x)
    unseen_above = _threshold_masks(unseen)
    one_hot = y[:, None] == np.unique(y)
    weights = np.ones(len(y))
    votes = np.zeros((len(unseen), one_hot.shape[1]))
    for _ in range(stages):
        right = (one_hot.T * weights) @ above
        left = (one_hot.T @ weights)[:, None] - right
        best = _argmax_with_tolerance(left.max(axis=0) + right.max(axis=0))
        leaf_classes = np.array([left[:, best].argmax(), right[:, best].argmax()])
        misclassified = leaf_classes[above[:, best].astype(int)] != one_hot.argmax(
            axis=1
        )
        error = max(weights @ misclassified / weights.sum(), 1e-12)
        alpha = np.log((1 - error) / error) + np.log(one_hot.shape[1] - 1)
        votes[
            np.arange(len(unseen)), leaf_classes[unseen_above[:, best].astype(int)]
        ] += alpha
        weights *= np.exp(alpha * misclassified)
    return votes / votes.sum(axis=1, keepdims=True)


def boosted_trees(x, y, unseen, stages=100, depth=3, fresh=1):
    above = _threshold_masks(np.vstack([x, unseen]))
    one_hot = y[:, None] == np.unique(y)
    splits = []
    logits = np.log(one_hot.sum(axis=0)) + np.zeros((len(above), 1))
    for _ in range(stages):
        p = softmax(logits[: len(x)])
        splits = splits[fresh:]
        terms = np.column_stack(
            [(p * (1 - p)).sum(axis=1) / (p.shape[1] - 1), one_hot - p]
        )
        while len(splits) < depth:
            node_ids, gains = above[: len(x), splits] @ 2 ** np.arange(len(splits)), 0
            for mask in (node_ids == node_id for node_id in np.unique(node_ids)):
                right = terms[mask].T @ above[: len(x)][mask]
                for child in (right, terms[mask].sum(axis=0)[:, None] - right):
                    gains = gains + (child[1:] ** 2).sum(axis=0) / (child[0] + 1)
            splits.append(_argmax_with_tolerance(gains))
        leaf_ids = above[:, splits] @ 2 ** np.arange(depth)
        for mask in (leaf_ids == leaf_id for leaf_id in np.unique(leaf_ids)):
            sums = terms[mask[: len(x)]].sum(axis=0)
            logits[mask] += 0.1 * np.clip(sums[1:] / (sums[0] + 1), -5, 5)
    return softmax(logits[len(x) :])


def decision_tree(x, y, unseen, depth=5):
    def predict_proba(above, one_hot, unseen_above, depth):
        right = one_hot.T @ above
        counts = np.stack([one_hot.sum(axis=0)[:, None] - right, right])
        purity = ((counts**2).sum(axis=1) / np.maximum(counts.sum(axis=1), 1)).sum(
            axis=0
        )
        is_last_edge = np.arange(len(purity)) % len(BIN_EDGES) == len(BIN_EDGES) - 1
        best = _argmax_with_tolerance(
            purity * (counts.sum(axis=1).all(axis=0) | is_last_edge)
        )
        probs = np.tile(one_hot.mean(axis=0), (len(unseen_above), 1))
        for branch in np.unique(above[:, best]) if depth else ():
            mask = above[:, best] == branch
            unseen_mask = unseen_above[:, best] == branch
            probs[unseen_mask] = predict_proba(
                above[mask], one_hot[mask], unseen_above[unseen_mask], depth - 1
            )
        return probs

    return predict_proba(
        _threshold_masks(x), y[:, None] == np.unique(y), _threshold_masks(unseen), depth
    )


def quadratic_discriminant(x, y, unseen, shrinkage=0.1):
    logits = []
    for rows in (x[y == label] for label in np.unique(y)):
        covariance = (1 - shrinkage) * np.cov(rows.T, bias=True) + shrinkage * np.eye(
            x.shape[1]
        )
        distances = np.array(
            [d @ np.linalg.solve(covariance, d) for d in unseen - rows.mean(0)]
        )
        logits.append(
            np.log(len(rows)) - (np.linalg.slogdet(covariance)[1] + distances) / 2
        )
    return np.exp(logits - np.logaddexp.reduce(logits)).T


def class_prior_baseline(x, y, unseen):
    return np.tile(np.unique(y, return_counts=True)[1] / len(y), (len(unseen), 1))


SOLVERS = {
    "qda": quadratic_discriminant,
    "baseline": class_prior_baseline,
    "lr": logistic_regression,
    "lda": linear_discriminant,
    "nb": naive_bayes,
    "ridge": ridge,
    "svm": linear_svm,
    "ada": boosted_stumps,
    "gbt": boosted_trees,
    "dt": decision_tree,
}
