"""Classifiers fitted from class moments, scatter matrices and gradients."""

from abc import abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from barloom.functions.numbers import INFINITY, total
from barloom.models.samples import Learner, LocalSample, DistributedSamples
from barloom.operators.arrays import softmax
from barloom.operators.columns import with_columns

# Added to variances, because some features are constant within a class or collinear.
VARIANCE_FLOOR, COVARIANCE_FLOOR = 1e-9, 1e-6

# Intercepts are not regularised, so the Hessian may be singular without this diagonal term.
MIN_CURVATURE = 1e-8

SOLUTION_SCHEMA = "weights array<array<double>>, intercepts array<double>, error string"
NEWTON_STATE_SCHEMA = (
    "point array<array<double>>, trial array<array<double>>, loss double, converged boolean,"
    " passes int, error string"
)


@dataclass(frozen=True)
class Baseline(Learner):
    """Baseline classifier that ignores the inputs and predicts the training class priors."""

    def fit(self, samples: DistributedSamples) -> DataFrame:
        return samples.moments.selectExpr(
            *("sample", "counts AS intercepts", "'shares' AS link"),
            "transform(means, own -> array_repeat(0D, size(own))) AS weights",
        )

    def fit_one(self, sample: LocalSample) -> dict:
        weights = np.zeros((len(sample.counts), sample.x.shape[1]))
        return {"intercepts": sample.counts, "link": "shares", "weights": weights}


@dataclass(frozen=True)
class NaiveBayes(Learner):
    """Gaussian naive Bayes: assumes independent, normally distributed inputs within each class."""

    def fit(self, samples: DistributedSamples) -> DataFrame:
        variances_sql = (
            f"transform(variances, own -> transform(own, v -> v + {VARIANCE_FLOOR}))"
        )
        intercept_sql = f"ln(n) - {total('transform(own, v -> ln(v))')} / 2"
        return with_columns(samples.moments, {"variances": variances_sql}).selectExpr(
            *("sample", "means", "variances", "'softmax' AS link"),
            f"zip_with(counts, variances, (n, own) -> {intercept_sql}) AS intercepts",
        )

    def fit_one(self, sample: LocalSample) -> dict:
        variances = sample.variances + VARIANCE_FLOOR
        intercepts = np.log(sample.counts) - np.log(variances).sum(axis=1) / 2
        return {
            "means": sample.means,
            "variances": variances,
            "link": "softmax",
            "intercepts": intercepts,
        }


@dataclass(frozen=True)
class LinearDiscriminant(Learner):
    """Linear discriminant analysis: Gaussian classes with a shared covariance matrix."""

    def fit(self, samples: DistributedSamples) -> DataFrame:
        solutions = samples.solve(
            samples.moments, _within_scatter, self._solve, SOLUTION_SCHEMA
        )
        return solutions.selectExpr(
            "sample", "weights", "intercepts", "error", "'softmax' AS link"
        )

    def fit_one(self, sample: LocalSample) -> dict:
        return _solve_sample(sample, _within_scatter, self._solve) | {"link": "softmax"}

    def _solve(self, totals: np.ndarray, counts: np.ndarray, means: np.ndarray) -> dict:
        covariance = _unpack_symmetric(totals, means.shape[1])[0] / counts.sum()
        weights = np.linalg.solve(
            _add_to_diagonal(covariance, COVARIANCE_FLOOR), means.T
        ).T
        return {
            "weights": weights,
            "intercepts": np.log(counts) - (weights * means).sum(1) / 2,
        }


@dataclass(frozen=True)
class QuadraticDiscriminant(Learner):
    """Quadratic discriminant analysis: per-class covariances separate classes by volatility.

    ``shrinkage`` regularises each covariance toward the identity matrix (Friedman, 1989), so a
    class may have fewer rows than inputs.
    """

    shrinkage: float = 0.1

    def __post_init__(self):
        if not 0 < self.shrinkage <= 1:
            raise ValueError("the shrinkage must exceed 0 and be at most 1")

    def fit(self, samples: DistributedSamples) -> DataFrame:
        schema = "whiteners array<array<array<double>>>, intercepts array<double>, error string"
        return samples.solve(
            samples.moments, _class_scatters, self._solve, schema
        ).selectExpr(
            "sample", "means", "whiteners", "intercepts", "error", "'softmax' AS link"
        )

    def fit_one(self, sample: LocalSample) -> dict:
        params = _solve_sample(sample, _class_scatters, self._solve)
        return params | {"means": sample.means, "link": "softmax"}

    def _solve(self, totals: np.ndarray, counts: np.ndarray, means: np.ndarray) -> dict:
        covariances = _unpack_symmetric(totals, means.shape[1]) / counts[:, None, None]
        shrunk_covariances = (
            1 - self.shrinkage
        ) * covariances + self.shrinkage * np.eye(means.shape[1])
        cholesky_factors = np.linalg.cholesky(shrunk_covariances)
        half_log_dets = np.log(np.linalg.diagonal(cholesky_factors)).sum(axis=1)
        return {
            "whiteners": np.linalg.inv(cholesky_factors),
            "intercepts": np.log(counts) - half_log_dets,
        }


@dataclass(frozen=True)
class Ridge(Learner):
    """Ridge classifier: L2-regularised least squares on one-vs-rest targets of 1 and -1."""

    penalty: float = 1.0

    def fit(self, samples: DistributedSamples) -> DataFrame:
        solutions = samples.solve(
            samples.moments, _within_scatter, self._solve, SOLUTION_SCHEMA
        )
        return solutions.select("sample", "weights", "intercepts", "error")

    def fit_one(self, sample: LocalSample) -> dict:
        return _solve_sample(sample, _within_scatter, self._solve)

    def _solve(self, totals: np.ndarray, counts: np.ndarray, means: np.ndarray) -> dict:
        overall_mean = counts @ means / counts.sum()
        weighted_offsets = counts * (means - overall_mean).T
        scatter = _unpack_symmetric(totals, len(overall_mean))[0] + weighted_offsets @ (
            means - overall_mean
        )
        weights = np.linalg.solve(
            _add_to_diagonal(scatter, self.penalty), 2 * weighted_offsets
        ).T
        intercepts = 2 * counts / counts.sum() - 1 - weights @ overall_mean
        return {"weights": weights, "intercepts": intercepts}


@dataclass(frozen=True)
class NewtonLearner(Learner):
    """Linear classifier that minimises ``loss + penalty * ||weights||^2 / 2`` by Newton's method.

    Each pass sums the loss, gradient and Hessian at each model's ``trial`` point, whose rows hold a
    class's weights followed by its intercept. If the objective increases, the step is backtracked.
    Each model converges independently of the others, once its predicted improvement is within
    ``tolerance`` relative to its objective. A model that has not converged after ``most_passes`` is
    returned with ``converged`` set to false.
    """

    penalty: float = 1.0
    tolerance: float = 1e-10
    most_passes: int = 200

    @staticmethod
    @abstractmethod
    def contrasts(n_classes: int) -> np.ndarray:
        """Return the contrast vectors, one per row, that decompose the Hessian in margin space."""

    @staticmethod
    @abstractmethod
    def derivatives(margins: np.ndarray, one_hot: np.ndarray) -> tuple:
        """Return the total loss, and each row's gradients by class and curvatures by contrast."""

    def descend(
        self, samples: DistributedSamples, initial_intercept_sql: str
    ) -> DataFrame:
        """Optimise from zero weights and intercepts given as SQL over the class prior ``share``."""
        priors_sql = f"transform(counts, n -> n / {total('counts')})"
        class_params_sql = (
            f"array_append(array_repeat(0D, size(means[0])), {initial_intercept_sql})"
        )
        initial_point_sql = f"transform({priors_sql}, share -> {class_params_sql})"
        models = samples.moments.selectExpr(
            *(
                "sample",
                "blocks",
                f"{initial_point_sql} AS point",
                f"{initial_point_sql} AS trial",
                f"{INFINITY} AS loss",
            ),
            *("false AS converged", "0 AS passes", "string(NULL) AS error"),
        )
        run_pass = partial(
            samples.solve,
            share=self._share,
            step=self._step,
            fields=NEWTON_STATE_SCHEMA,
        )
        is_active_sql = (
            f"error IS NULL AND NOT converged AND passes < {self.most_passes}"
        )
        while not models.where(is_active_sql).isEmpty():
            models = samples.advance(models, run_pass, is_active_sql)
        return models.selectExpr(
            *("sample", "converged", "passes", "error"),
            "transform(point, own -> slice(own, 1, size(own) - 1)) AS weights",
            "transform(point, own -> element_at(own, -1)) AS intercepts",
        )

    def descend_one(self, sample: LocalSample, intercepts: np.ndarray) -> dict:
        """Run the same optimisation as :meth:`descend` on a sample that fits in one task."""
        initial_point = np.column_stack(
            [np.zeros((len(sample.counts), sample.x.shape[1])), intercepts]
        )
        state = {
            "point": initial_point,
            "trial": initial_point,
            "loss": np.inf,
            "passes": 0,
        }
        converged = False
        while not converged and state["passes"] < self.most_passes:
            state = self._step(
                sample.totals(self._share, trial=state["trial"]), **state
            )
            converged = state.pop("converged")
        params = {
            "weights": state["point"][:, :-1],
            "intercepts": state["point"][:, -1],
        }
        return params | {"converged": converged, "passes": state["passes"]}

    def _share(
        self, x: np.ndarray, labels: np.ndarray, trial: np.ndarray
    ) -> np.ndarray:
        design = np.vstack([x.T, np.ones(len(labels))])
        one_hot = np.eye(len(trial))[:, labels]
        loss, gradients, curvatures = self.derivatives(trial @ design, one_hot)
        scatters = (
            _scatter_triangle(
                design[:, curvature > 0] * np.sqrt(curvature[curvature > 0])
            )
            for curvature in curvatures
        )
        return np.concatenate([[loss], (gradients @ design.T).ravel(), *scatters])

    def _step(
        self,
        totals: np.ndarray,
        point: np.ndarray,
        trial: np.ndarray,
        loss: float,
        passes: int,
    ) -> dict:
        n_classes, n_coefs = trial.shape
        penalties = np.append(np.full(n_coefs - 1, self.penalty), 0.0)
        trial_loss = totals[0] + (penalties * trial**2).sum() / 2
        state = {"point": point, "loss": loss, "converged": False, "passes": passes + 1}
        if not trial_loss <= loss:
            return state | {"trial": (2 * point + trial) / 3}
        gradient = totals[1 : 1 + trial.size] + (penalties * trial).ravel()
        hessian = np.zeros((n_classes, n_coefs, n_classes, n_coefs))
        for contrast, scatter in zip(
            self.contrasts(n_classes),
            _unpack_symmetric(totals[1 + trial.size :], n_coefs),
        ):
            for a, b in np.argwhere(np.outer(contrast, contrast)):
                hessian[a, :, b] += contrast[a] * contrast[b] * scatter
        diagonal_terms = np.tile(np.maximum(penalties, MIN_CURVATURE), n_classes)
        step = np.linalg.solve(
            _add_to_diagonal(hessian.reshape(trial.size, -1), diagonal_terms), gradient
        )
        state.update(
            point=trial,
            loss=trial_loss,
            converged=gradient @ step <= self.tolerance * trial_loss,
        )
        return state | {"trial": trial - step.reshape(trial.shape)}


@dataclass(frozen=True)
class Logistic(NewtonLearner):
    """Softmax regression on the summed log loss, initialised from the class priors."""

    def fit(self, samples: DistributedSamples) -> DataFrame:
        return with_columns(self.descend(samples, "ln(share)"), {"link": "'softmax'"})

    def fit_one(self, sample: LocalSample) -> dict:
        priors = sample.counts / sample.counts.sum()
        return self.descend_one(sample, np.log(priors)) | {"link": "softmax"}

    @staticmethod
    def contrasts(n_classes: int) -> np.ndarray:
        return np.array([a - b for a, b in combinations(np.eye(n_classes), 2)])

    @staticmethod
    def derivatives(margins: np.ndarray, one_hot: np.ndarray) -> tuple:
        loss = np.logaddexp.reduce(margins - (margins * one_hot).sum(axis=0)).sum()
        probabilities = softmax(margins)
        return (
            loss,
            probabilities - one_hot,
            [a * b for a, b in combinations(probabilities, 2)],
        )


@dataclass(frozen=True)
class LinearSVM(NewtonLearner):
    """One-vs-rest linear support vector machine.

    Uses the squared hinge loss, for which Newton's method converges in finitely many steps (Keerthi
    and DeCoste, 2005).
    """

    penalty: float = 10.0

    def fit(self, samples: DistributedSamples) -> DataFrame:
        return self.descend(samples, "2 * share - 1")

    def fit_one(self, sample: LocalSample) -> dict:
        return self.descend_one(sample, 2 * sample.counts / sample.counts.sum() - 1)

    @staticmethod
    def contrasts(n_classes: int) -> np.ndarray:
        return np.eye(n_classes)

    @staticmethod
    def derivatives(margins: np.ndarray, one_hot: np.ndarray) -> tuple:
        signs = 2 * one_hot - 1
        hinge_losses = np.maximum(1 - signs * margins, 0)
        return (
            np.square(hinge_losses).sum(),
            -2 * signs * hinge_losses,
            2.0 * (hinge_losses > 0),
        )


def quadratic_log_likelihood(
    x: np.ndarray, means: np.ndarray, whiteners: np.ndarray
) -> np.ndarray:
    """Return -1/2 times the squared Mahalanobis distance for each preprocessed row and class."""
    whitened = (x - means[:, None]) @ whiteners.mT
    return -np.square(whitened).sum(axis=2).T / 2


def _solve_sample(sample: LocalSample, share: Callable, solve: Callable) -> dict:
    return solve(sample.totals(share, means=sample.means), sample.counts, sample.means)


def _class_scatters(x: np.ndarray, labels: np.ndarray, means: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            _scatter_triangle((x[labels == label] - mean).T)
            for label, mean in enumerate(means)
        ]
    )


def _within_scatter(x: np.ndarray, labels: np.ndarray, means: np.ndarray) -> np.ndarray:
    return _scatter_triangle((x - means[labels]).T)


def _scatter_triangle(columns: np.ndarray) -> np.ndarray:
    """Sum the columns' outer products, keeping only the lower triangle to reduce shuffle size."""
    return (columns @ columns.T)[np.tri(len(columns), dtype=bool)]


def _unpack_symmetric(triangles: np.ndarray, dim: int) -> np.ndarray:
    """Reconstruct symmetric matrices from their concatenated lower triangles."""
    lower_mask = np.tri(dim, dtype=bool)
    packed_indices = lower_mask.cumsum().reshape(lower_mask.shape) - 1
    return triangles.reshape(-1, lower_mask.sum()).take(
        np.where(lower_mask, packed_indices, packed_indices.T), axis=1
    )


def _add_to_diagonal(matrix: np.ndarray, values: np.ndarray | float) -> np.ndarray:
    matrix[np.diag_indices_from(matrix)] += values
    return matrix
