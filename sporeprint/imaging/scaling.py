"""Normalisation of pixel values (0 to 255) for model input. Arrays are channels-last."""

from __future__ import annotations

import numpy as np

# ImageNet RGB statistics, which pretrained backbones expect their input to be normalised with.
CHANNEL_MEANS = np.array([0.485, 0.456, 0.406])
CHANNEL_STDS = np.array([0.229, 0.224, 0.225])
# On-device preprocessing uses one scale for all channels, so this value approximates the three above.
DEVICE_STD = 0.226

DEVICE_SCALE = 1 / (DEVICE_STD * 255)
DEVICE_BIAS = -CHANNEL_MEANS / CHANNEL_STDS


def normalise(pixels: np.ndarray) -> np.ndarray:
    return (pixels / 255 - CHANNEL_MEANS) / CHANNEL_STDS


def denormalise(values: np.ndarray) -> np.ndarray:
    """Undo :func:`normalise`, returning intensities in [0, 1] for a valid image."""
    return values * CHANNEL_STDS + CHANNEL_MEANS


def to_signed(pixels: np.ndarray) -> np.ndarray:
    """Scale pixel values to [-1, 1]."""
    return pixels / 127.5 - 1


def normalise_for_device(pixels: np.ndarray) -> np.ndarray:
    """Apply the deployed model's approximation of :func:`normalise`."""
    return pixels * DEVICE_SCALE + DEVICE_BIAS
