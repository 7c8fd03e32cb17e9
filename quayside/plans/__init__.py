"""Jobs that write data: audited loads, landing loads, SQL steps and target table maintenance."""
