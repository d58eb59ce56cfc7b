"""Per-image operations that tasks apply to the images in their partition."""
