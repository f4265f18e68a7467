"""Constants and default thresholds for noise and traffic sensors. Levels are raw, not decibels."""

# Sensor types reported by a traffic device.
SOUND = "SOUND"
DISTANCE = "DISTANCE"
# Maps each wide-format column to its sensor type.
CHANNELS = {"sound_level": SOUND, "distance": DISTANCE}

# Noise: a volume above the threshold is a breach, and the sensor saturates at the ceiling.
BREACH_THRESHOLD = 1000
VOLUME_CEILING = 1023

# Traffic: sound below the noise floor is background noise. The bin edges separate low, medium and
# high sound levels, and very close, close and far distances in cm.
NOISE_FLOOR = 50
INTENSITY_BIN_EDGES = (70, 85)
PROXIMITY_BIN_EDGES = (10, 30)

# Default lookback window and available presets, in hours.
LOOKBACK_HOURS = 24
LOOKBACK_PRESETS = (1, 6, 12, 24, 48)

# Minimum number of paired readings required to report a correlation.
MIN_CORRELATION_PAIRS = 11

# Number of readings retained by the live views.
NOISE_BUFFER_SIZE = 500
TRAFFIC_BUFFER_SIZE = 60

# Default grouping keys for operators.
DEVICE_KEYS = ("device_id",)
