"""Default settings for the monitoring system. Each can be overridden by a job parameter."""

# Topic names are this prefix followed by the lowercase city name.
TOPIC_PREFIX = "consumo_"

# Cities charted on the dashboard, and their topics.
CHARTED_CITIES = ("Daule", "Samborondon")
CHARTED_TOPICS = ("consumo_samborondon", "consumo_daule")

# The monitor's window duration and watermark delay for late readings.
WINDOW_SIZE = "1 minute"
LATENESS = "1 minute"

# Window means above SPIKE_KWH are published to the feed; values above ALERT_KWH raise an alert.
SPIKE_KWH = 0.1
ALERT_KWH = 3.0
