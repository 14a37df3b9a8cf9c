SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at) FROM producer_sends
