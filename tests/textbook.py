"""Naive single-process reference implementations of the numerical methods, using full matrices."""

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd


def is_holdout(ids) -> np.ndarray:
    digests = (hashlib.md5(f"1:{sample_id}".encode()).hexdigest() for sample_id in ids)
    return np.array([int(digest[:8], 16) % 5 == 0 for digest in digests], dtype=bool)


def zero_fill(values) -> np.ndarray:
    return np.nan_to_num(np.array(list(values), dtype=float), nan=0, posinf=0, neginf=0)


def shift_channels(x: np.ndarray, offset: int) -> np.ndarray:
    return x[:, np.clip(np.arange(x.shape[1]) + offset, 0, x.shape[1] - 1)]


def preprocess(x: np.ndarray, window: int = 15) -> np.ndarray:
    m = window // 2
    offsets = range(-m, m + 1)
    weights = np.array([3 * m * m + 3 * m - 1 - 5 * k * k for k in offsets])
    detrended = x - (
        x[:, :1] + (x[:, -1:] - x[:, :1]) * np.arange(x.shape[1]) / (x.shape[1] - 1)
    )
    smoothed = (
        sum(w * shift_channels(detrended, k) for w, k in zip(weights, offsets))
        / weights.sum()
    )
    moving_average = sum(shift_channels(smoothed, k) for k in offsets) / window
    return (shift_channels(moving_average, 1) - shift_channels(moving_average, -1)) / 3


def deviations(x: np.ndarray) -> np.ndarray:
    return np.where(x.std(axis=0) < 1e-9, 1.0, x.std(axis=0))


def standardize(x: np.ndarray) -> np.ndarray:
    return (x - x.mean(axis=0)) / deviations(x)


def rms(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


class Nipals:
    """PLS1 regression using NIPALS with explicit deflation of the data matrix."""

    def __init__(self, x: np.ndarray, y: np.ndarray, n_components: int = 5):
        self.mean = x.mean(axis=0)
        self.std = deviations(x)
        self.intercept = y.mean()
        x, y = standardize(x), y - y.mean()
        self.weights = []
        self.loadings = []
        self.slopes = []
        self.gains = []
        while len(self.weights) < n_components and np.linalg.norm(x.T @ y) > 1e-7:
            weight = x.T @ y / np.linalg.norm(x.T @ y)
            score = x @ weight
            loading = x.T @ score / (score @ score)
            slope = y @ score / (score @ score)
            self.gains.append(y @ y - np.square(y - slope * score).sum())
            x = x - np.outer(score, loading)
            y = y - slope * score
            self.weights.append(weight)
            self.loadings.append(loading)
            self.slopes.append(slope)

    def project(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the component scores and X residuals for each row."""
        residual = (x - self.mean) / self.std
        scores = np.zeros((len(x), len(self.weights)))
        for index, (weight, loading) in enumerate(zip(self.weights, self.loadings)):
            scores[:, index] = residual @ weight
            residual = residual - np.outer(scores[:, index], loading)
        return scores, residual

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.intercept + self.project(x)[0] @ np.array(self.slopes)

    def coefs(self) -> np.ndarray:
        return self.predict(self.mean + np.diag(self.std)) - self.intercept


@dataclass
class Archive:
    """Full-length spectra sorted by ID, with row metadata and a zero-filled intensity matrix."""

    rows: pd.DataFrame
    raw: np.ndarray

    @classmethod
    def of(cls, spectra: pd.DataFrame) -> "Archive":
        is_complete = spectra.intensities.map(
            lambda x: x is not None and len(x) == 1400
        )
        complete_pdf = spectra[is_complete].sort_values("id")
        return cls(complete_pdf, zero_fill(complete_pdf.intensities))

    @classmethod
    def read(cls, data_dir: str) -> "Archive":
        return cls.of(pd.read_parquet(f"{data_dir}/spectra.parquet"))

    def __getitem__(self, mask) -> "Archive":
        return Archive(self.rows[np.asarray(mask)], self.raw[np.asarray(mask)])

    def __len__(self) -> int:
        return len(self.raw)

    @property
    def x(self) -> np.ndarray:
        return preprocess(self.raw)

    @property
    def y(self) -> np.ndarray:
        return self.rows.penicillin_g_l.to_numpy()

    def labelled(self) -> "Archive":
        return self[np.isfinite(self.y)]

    def split(self) -> tuple["Archive", "Archive"]:
        holdout_mask = is_holdout(self.rows.id)
        return self[~holdout_mask], self[holdout_mask]

    def fit(self, n_components: int = 5) -> Nipals:
        return Nipals(self.x, self.y, n_components)

    def errors(self, model: Nipals) -> np.ndarray:
        return model.predict(self.x) - self.y

    def best_fit(self) -> tuple[int, Nipals, float]:
        """Return (n_components, model, RMSE) for the fit with the lowest holdout RMSE."""
        training, holdout = self.split()
        rmse, n_components = min(
            (rms(holdout.errors(training.fit(k))), k) for k in range(1, 6)
        )
        return n_components, training.fit(n_components), rmse
