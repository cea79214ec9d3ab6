"""Constants for the grading task and the default training configuration."""

# Names of retinopathy grades 0 to 4, used in reports and captions.
GRADE_NAMES = ("No DR", "Mild", "Moderate", "Severe", "Proliferative")
SHORT_GRADE_NAMES = ("Normal", "Mild", "Moderate", "Severe", "Prolif")
GRADES = tuple(range(len(GRADE_NAMES)))

# An ordinal model predicts whether grade >= t for each threshold t.
THRESHOLDS = GRADES[1:]

# Models are trained on dataset A and evaluated cross-domain on dataset B.
DATASET_A = "A"
DATASET_B = "B"

# Composite key that identifies an image in every table.
IMAGE_KEY = ("dataset", "id_code")

# Default backbone feature dimension. Jobs can override it with `feature_width`.
FEATURE_WIDTH = 32

# Training hyperparameters.
SEED = 78
AUGMENTED_EPOCHS = 15
LEARNING_RATE = 1e-4
BATCH_SIZE = 32
HOLDOUT_PERCENT = 20
WEIGHT_DECAY = 1e-5
MIXUP_ALPHA = 0.2
MIXUP_PROBABILITY = 0.5

# Model input: side length in pixels and per-channel (RGB) ImageNet statistics.
INPUT_SIZE = 224
CHANNEL_NAMES = ("R", "G", "B")
CHANNEL_MEANS = (0.485, 0.456, 0.406)
CHANNEL_STDS = (0.229, 0.224, 0.225)

# Preprocessing: maximum luma treated as camera border, and the equalization grid size and clip limit.
BORDER_LUMA_THRESHOLD = 10
EQUALIZE_TILES = 8
EQUALIZE_CLIP_LIMIT = 2

# Augmentation: maximum rotation in degrees, and ranges for the colour jitter factors and blur sigma.
MAX_ROTATION_DEGREES = 10.0
BRIGHTNESS_FACTORS = (0.7, 1.3)
CONTRAST_FACTORS = (0.7, 1.3)
SATURATION_FACTORS = (0.8, 1.2)
BLUR_SIGMAS = (0.1, 1.0)
