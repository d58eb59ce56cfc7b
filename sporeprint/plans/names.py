"""Default dataset, checkpoint and backbone names used by the jobs."""

CURRENT_CRAWL = "photos_current"
EARLIER_CRAWLS = "photos_spring, photos_summer, photos_autumn"
MAIN_DATASET = "photos_main"
MAIN_CHECKPOINT = "ckpt_main"
MAIN_BACKBONE = "bb_main"
PHOTO_CHECKPOINT = "ckpt_photos"
