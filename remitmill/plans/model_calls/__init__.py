"""Jobs that build model requests, process replies and measure call costs."""
