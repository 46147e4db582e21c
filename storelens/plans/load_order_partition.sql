-- Every order row of load day 20260310, repeated loads kept.
SELECT id, order_status, user_id, final_total_amount, create_time, order_comment, ds FROM order_info WHERE ds = '20260310'
