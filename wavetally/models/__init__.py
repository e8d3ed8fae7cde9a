"""Models for imputing missing catalog values and flagging anomalous figures."""
