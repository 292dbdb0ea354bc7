"""Default parameters of the tick jobs.

Every operator takes these as keyword arguments; the values here are the
defaults the pipeline was specified with.
"""

# Tumbling VWAP window and the allowed event-time disorder of the stream.
VWAP_WINDOW_SECONDS = 10
WATERMARK_DELAY_SECONDS = 5

# Price spike: alert from a 2% move against the previous tick, HIGH from 4%.
PRICE_SPIKE_FRACTION = 0.02
PRICE_SPIKE_HIGH_FRACTION = 0.04

# Volume spike: alert when volume is at least 5 times the prior average.
VOLUME_SPIKE_MULTIPLE = 5.0
VOLUME_EMA_ALPHA = 0.1

# Record tags written into derived records.
ENRICHED_RECORD_TYPE = "enriched_tick"
VWAP_RECORD_TYPE = "10s_vwap"
PRICE_SPIKE = "PRICE_SPIKE"
VOLUME_SPIKE = "VOLUME_SPIKE"

# Topics of the raw feed and of the three derived streams.
RAW_TOPIC = "raw-ticks"
ENRICHED_TOPIC = "enriched-ticks"
VWAP_TOPIC = "vwap-ticks"
ALERTS_TOPIC = "alerts"
DERIVED_TOPICS = (ENRICHED_TOPIC, VWAP_TOPIC, ALERTS_TOPIC)

# Landed files roll after this many records.
LANDING_RECORDS_PER_FILE = 5

# Warm-up rows that start an independent range of a symbol's volume average.
# 0.9**400 is below 1e-18, so a range started this far back agrees with the
# sequential average to far better than 1e-9; 1000 rows make it bit-identical
# in practice. Every range boundary is verified, whatever the warm-up.
EMA_WARMUP_FAST = 400
EMA_WARMUP_EXACT = 1000

# Rows of a range of the sequential scan: the most that one Python call gets,
# and a shorter length that spreads one hot symbol over many tasks.
MAX_RANGE_ROWS = 2_000_000
SHORT_RANGE_ROWS = 20_000

# Messages that a stream takes from the topic for one micro-batch, so that the
# first batch after a start is no larger than later ones.
MAX_BATCH_MESSAGES = 1_000_000
