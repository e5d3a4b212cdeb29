"""Fantasy score forecasting from basketball player game logs."""
